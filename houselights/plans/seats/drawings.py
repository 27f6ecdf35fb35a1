"""Extract seat and label marks from the SVG drawings in seat-map pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    explode,
    inline,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)

from houselights.functions.markup import elements, has_class
from houselights.operators.joins import absent_from, present_in
from houselights.operators.keyed import latest_per_key
from houselights.operators.skew import repartition_for_compute
from houselights.plans.seats.hall import LABEL_MARK, load_labels, load_positions
from houselights.session import run_in_parallel, materialise
from houselights.sources.workspace import Workspace

# CSS selectors for the seat map and for the zone containers nested inside it.
MAP_SELECTOR = "#seatmap"
ZONE_SELECTORS = (
    "#Amphitheatre",
    "#Orchestra-Stalls",
    "#Stalls-Circle",
    "#Grand-Tier",
    "#Balcony",
)

# SVG transforms that position a seat group (translate) and an upright label (matrix).
_TRANSLATE_PATTERN = r"translate\(([^,)]+),\s*([^)]+)\)"
_UPRIGHT_MATRIX_PATTERN = r"matrix\((?:[0-9]\s+){4}([-0-9.]+)\s+([-0-9.]+)\)"


def _mark(mark_id: Column, zone_name: Column, cx: Column, cy: Column) -> Column:
    return struct(
        mark_id.alias("mark_id"),
        zone_name.alias("zone_name"),
        cx.alias("cx"),
        cy.alias("cy"),
    )


def _transformed_mark(mark_id: Column, zone_name: Column, pattern: str) -> Column:
    """Build a mark from the element's transform, or null if it does not match `pattern`."""
    transform = col("attributes")["transform"]
    cx, cy = (regexp_extract(transform, pattern, group) for group in (1, 2))
    return when(transform.rlike(pattern), _mark(mark_id, zone_name, cx, cy))


def _seat_mark() -> Column:
    """Build the mark for an active seat element, using its innermost zone within the map."""
    attributes = col("attributes")
    tag = col("tag")
    ancestor_path = array_join("inside.selector", "")
    zone = regexp_extract(
        ancestor_path, f"{MAP_SELECTOR}.*({'|'.join(ZONE_SELECTORS)})", 1
    )
    id_and_zone = attributes["id"], translate(zone, "-#", " ")
    is_active = has_class(attributes, "seat") & ~attributes["class"].contains(
        "seat--killed"
    )
    circle_mark = _mark(*id_and_zone, attributes["cx"], attributes["cy"])
    group_mark = _transformed_mark(*id_and_zone, _TRANSLATE_PATTERN)
    mark = when(tag.isin("circle", "ellipse"), circle_mark).when(tag == "g", group_mark)
    return when(is_active & (zone != ""), mark)


def _label_mark() -> Column:
    """Build the mark for an upright row label that contains at least one letter."""
    attributes = col("attributes")
    is_label = (
        (col("tag") == "text")
        & has_class(attributes, "st3")
        & has_class(attributes, "st4")
        & (has_class(attributes, "st5") | has_class(attributes, "st6"))
        & col("text").rlike("[A-Za-z]")
    )
    return when(
        is_label,
        _transformed_mark(lit(LABEL_MARK), col("text"), _UPRIGHT_MATRIX_PATTERN),
    )


def drawn_marks(pages: DataFrame) -> DataFrame:
    """Extract one mark per active seat and label in the pages. Coordinates stay as raw strings."""
    shapes = elements("html", [".seat", "text.st3"], [MAP_SELECTOR, *ZONE_SELECTORS])
    # Wrap the mark in a generator so that Spark evaluates it once, rather than once per field.
    mark = explode(array(coalesce(_seat_mark(), _label_mark())))
    return (
        repartition_for_compute(pages)
        .withColumn("shapes", shapes)
        .select("page_id", "venue_id", inline("shapes"))
        .select("page_id", "venue_id", mark.alias("mark"))
        .where("mark IS NOT NULL")
        .select("page_id", "venue_id", "mark.*")
    )


def _with_area(marks: DataFrame) -> DataFrame:
    """Add an ``area`` column: the zone name for seats, and one shared value for all labels."""
    is_label = col("mark_id") == LABEL_MARK
    return marks.withColumn(
        "area", when(is_label, LABEL_MARK).otherwise(col("zone_name"))
    )


def get_latest_marks(extracted_marks: DataFrame, pages: DataFrame) -> DataFrame:
    """For each venue and zone, return the marks from the latest page that contains the zone."""
    marks = _with_area(extracted_marks)
    page_areas = marks.select("page_id", "venue_id", "area").distinct()
    timestamped_areas = page_areas.join(
        pages.select("page_id", "fetched_at"), "page_id"
    )
    latest_pages = latest_per_key(
        timestamped_areas, ["venue_id", "area"], "fetched_at", "page_id"
    )
    return present_in(marks, latest_pages, ["page_id", "area"]).drop("area")


def upsert_marks(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert marks by venue and zone, replacing all existing marks of each zone in `updates`."""
    unchanged = absent_from(
        _with_area(existing), _with_area(updates), ["venue_id", "area"]
    )
    return unchanged.drop("area").union(updates.select(*existing.columns))


def _read_seat_map_pages(workspace: Workspace) -> DataFrame:
    return workspace.landed("site_pages").where(
        "page_kind = 'seat_map' AND html IS NOT NULL"
    )


def seat_map_extract(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Extract seat and label coordinates from every seat-map page and publish them as JSON."""
    workspace = Workspace(spark, data_dir, **settings)
    return workspace.publish(
        "drawn_marks", drawn_marks(_read_seat_map_pages(workspace)), format="json"
    )


def seat_positions_redraw(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Update the stored seat and label positions from the latest seat map of each zone.

    Error pages contain no zones, so they overwrite nothing. Zones that appear in no seat map keep
    their landed marks.
    """
    workspace = Workspace(spark, data_dir, **settings)
    pages = _read_seat_map_pages(workspace)
    latest_marks = get_latest_marks(materialise(drawn_marks(pages)), pages)
    marks = materialise(upsert_marks(workspace.landed("seat_map_marks"), latest_marks))
    positions, _ = run_in_parallel(
        spark,
        lambda: load_positions(workspace, marks),
        lambda: load_labels(workspace, marks),
    )
    return positions
