"""Scrape past seasons' casts from season index pages and the cast lists they link to."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    posexplode,
    row_number,
    size,
    split,
    when,
)

from houselights.domain import CAST_LIST_PATH, EVENTS_PATH
from houselights.functions.markup import get_classes, elements
from houselights.functions.text import trim
from houselights.operators.skew import repartition_for_compute
from houselights.plans.casts.announced import CAST_COLUMNS
from houselights.sources.pages import get_latest_pages
from houselights.sources.workspace import Workspace

PAGE_CASTS_TABLE = "page_casts"

# CSS classes of the divs that make up a cast list.
_SECTION = "cast-section"
_ROLE_CELL = "cast-role"
_NAME_CELL = "cast-name"


def extract_index_links(index_pages: DataFrame) -> DataFrame:
    """Extract the distinct cast list links from the ``<ul>`` elements of each index page.

    Season, slug and performance are null unless the link has the form
    ``/tickets-and-events/<season>/<slug>/cast-list/<performance>``.
    """
    href = col("href")
    list_hrefs = expr(
        "transform(filter(links, link -> size(link.inside) > 0), link -> link.attributes.href)"
    )
    season_and_rest = split(get(split(href, EVENTS_PATH, 2), 1), "/", 2)
    slug_and_id = split(get(season_and_rest, 1), CAST_LIST_PATH)
    url_parts = {
        "season_id": get(season_and_rest, 0),
        "slug": get(slug_and_id, 0),
        "performance_id": get(slug_and_id, 1),
    }
    return (
        index_pages.select("page_url", elements("html", ["a"], ["ul"]).alias("links"))
        .select("page_url", explode(array_distinct(list_hrefs)).alias("href"))
        .where(href.contains(EVENTS_PATH) & href.contains(CAST_LIST_PATH))
        .withColumns(
            {
                name: when(size(slug_and_id) == 2, part)
                for name, part in url_parts.items()
            }
        )
    )


def parse_cast_lines(cast_pages: DataFrame) -> DataFrame:
    """Parse each page's ``html`` into ``role_name`` and ``names`` rows, keeping its other columns.

    Role and name cells are paired by position within each section. Unpaired cells are dropped.
    """
    page_columns = cast_pages.drop("html").columns
    section_key = ["page_id", "section"]
    cells = elements(
        "html", [f"div.{_ROLE_CELL}", f"div.{_NAME_CELL}"], [f"div.{_SECTION}"]
    )
    cell_types = array_intersect(
        get_classes(col("cell.attributes")), lit([_ROLE_CELL, _NAME_CELL])
    )
    line_no = row_number().over(
        Window.partitionBy(*section_key, "kind").orderBy("cell_no")
    )
    names = F.max(when(col("kind") == _NAME_CELL, col("text")))
    return (
        cast_pages.select(*page_columns, cells.alias("cells"))
        .select(*page_columns, posexplode("cells").alias("cell_no", "cell"))
        .withColumn("section", explode("cell.inside.element_no"))
        .select(
            *page_columns,
            "section",
            "cell_no",
            "cell.text",
            explode(cell_types).alias("kind"),
        )
        .repartition(*section_key)
        .withColumn("line_no", line_no)
        .withColumn("names", names.over(Window.partitionBy(*section_key, "line_no")))
        .where((col("kind") == _ROLE_CELL) & isnotnull("names"))
        .selectExpr(*page_columns, "text AS role_name", "names")
    )


def explode_artists(cast_lines: DataFrame) -> DataFrame:
    """Explode ``names`` into one row per artist, parsing an optional "replaces <name>" suffix."""
    names_expr = "IF(is_replacing, sides[0], names)"
    artists_expr = (
        f"flatten(transform(split({names_expr}, ' and '), part -> split(part, ', ')))"
    )
    return (
        cast_lines.withColumn("sides", split("names", " replaces "))
        .withColumn("is_replacing", size("sides") == 2)
        .withColumn("replaced_name", expr("IF(is_replacing, sides[1], NULL)"))
        .withColumn("artist", explode(expr(artists_expr)))
        .withColumn("artist_name", trim("artist"))
        .drop("names", "sides", "artist")
    )


def page_casts(pages: DataFrame) -> DataFrame:
    """Build casts table rows from the latest version of each linked page, parsing each once."""
    links = extract_index_links(get_latest_pages(pages, "cast_index")).dropna(
        subset="performance_id"
    )
    targets = links.selectExpr(
        "href AS page_url", "season_id", "slug", "performance_id"
    ).distinct()
    linked_pages = get_latest_pages(pages, "cast_list").join(targets, "page_url")
    return explode_artists(
        parse_cast_lines(repartition_for_compute(linked_pages))
    ).selectExpr(*CAST_COLUMNS, "page_url AS source_url", "slug", "season_id")


def scrape_page_casts(work: Workspace) -> DataFrame:
    """Scrape casts from the landed pages and overwrite the page casts table."""
    return work.publish(PAGE_CASTS_TABLE, page_casts(work.landed("site_pages")))


def cast_list_links(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Extract and parse the cast list links in the latest season index pages."""
    pages = Workspace(spark, data_dir, **settings).landed("site_pages")
    return extract_index_links(get_latest_pages(pages, "cast_index"))


def historic_casts_scrape(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Scrape and store the cast lists linked from the season index pages."""
    return scrape_page_casts(Workspace(spark, data_dir, **settings)).drop("source_url")
