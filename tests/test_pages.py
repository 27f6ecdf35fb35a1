"""Test the HTML parsing jobs against a full element tree traversal of every sample page."""

import re
from collections import Counter
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

import pyarrow.parquet as pq
import pytest

from houselights.plans.casts.historic import cast_list_links, historic_casts_scrape
from houselights.plans.casts.upkeep import casts_backfill, missing_casts_register
from houselights.plans.landing.images import page_image_urls
from houselights.plans.seats.drawings import ZONE_SELECTORS, seat_map_extract
from houselights.statements import render_statement
from tests.support import normalize_arrow_rows, run_duckdb_query, collect_rows


class PageTree(HTMLParser):
    """Parse an HTML page into an element tree, with a separate element for each text node."""

    def __init__(self, html):
        super().__init__()
        self.root = Element("page")
        self.path = [self.root]
        self.feed(html or "")

    def handle_starttag(self, tag, attrs):
        self.path.append(SubElement(self.path[-1], tag, dict(attrs)))

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        SubElement(self.path[-1], "piece").text = data


def get_element_text(element):
    return "".join(element.itertext())


def find_by_classes(parent, *classes, tag=None):
    return [
        node
        for node in parent.iter(tag)
        if {*classes} <= {*node.get("class", "").split()}
    ]


def newest(pages, page_kind):
    return {page["page_url"]: page for page in pages if page["page_kind"] == page_kind}


@pytest.fixture(scope="module")
def pages(sample_dir):
    """Return all sample pages with their parsed ``tree``, oldest first."""
    rows = pq.read_table(f"{sample_dir}/site_pages.parquet").to_pylist()
    rows.sort(key=lambda page: (page["fetched_at"], page["page_id"]))
    return [page | {"tree": PageTree(page["html"]).root} for page in rows]


@pytest.fixture(scope="module")
def links(pages):
    cast_links = set()
    for url, page in newest(pages, "cast_index").items():
        for href in (
            anchor.get("href", "") for anchor in page["tree"].iterfind(".//ul//a")
        ):
            if "/tickets-and-events/" in href and "/cast-list/" in href:
                season, _, rest = href.partition("/tickets-and-events/")[2].partition(
                    "/"
                )
                parts = [season, *rest.split("/cast-list/")]
                cast_links.add((url, href, *(parts if len(parts) == 3 else [None] * 3)))
    return cast_links


def extract_credits(tree):
    """Yield the role, artist, replacement flag and replaced artist for each credit."""
    for section in find_by_classes(tree, "cast-section", tag="div"):
        columns = [
            find_by_classes(section, name, tag="div")
            for name in ("cast-role", "cast-name")
        ]
        for role, cell in zip(*columns, strict=False):
            parts = get_element_text(cell).split(" replaces ")
            names, replaced = (
                parts if len(parts) == 2 else (get_element_text(cell), None)
            )
            for name in re.split(" and |, (?!and )", names):
                yield get_element_text(
                    role
                ), name.strip(), replaced is not None, replaced


@pytest.fixture(scope="module")
def page_casts(pages, links):
    cast_pages = newest(pages, "cast_list")
    return [
        (performance_id, cast_pages[href]["venue_id"], *credit, slug, season)
        for href, season, slug, performance_id in {link[1:] for link in links}
        if performance_id is not None and href in cast_pages
        for credit in extract_credits(cast_pages[href]["tree"])
    ]


def extract_seat_map_marks(tree):
    """Yield the ID, zone name or label text, and coordinates of each seat and label."""
    for zone in (selector[1:] for selector in ZONE_SELECTORS):
        for shape in tree.iterfind(f".//*[@id='seatmap']//*[@id='{zone}']//*[@class]"):
            coords = (
                [shape.get("cx"), shape.get("cy")]
                if shape.tag in ("circle", "ellipse")
                else []
            )
            if shape.tag == "g":
                translation = (
                    shape.get("transform").partition("translate(")[2].partition(")")[0]
                )
                coords = translation.replace(", ", ",").split(",")
            classes = shape.get("class").split()
            if len(coords) == 2 and "seat" in classes and "seat--killed" not in classes:
                yield shape.get("id"), zone.replace("-", " "), *coords
    for label in find_by_classes(tree, "st3", "st4", tag="text"):
        *rotation, x, y = (
            label.get("transform").removeprefix("matrix(").removesuffix(")").split()
        )
        is_styled = {"st5", "st6"} & {*label.get("class").split()}
        if (
            is_styled
            and len("".join(rotation)) == 4
            and re.search("[A-Za-z]", get_element_text(label))
        ):
            yield "Text", get_element_text(label), x, y


def test_cast_list_links(spark, sample_dir, links):
    assert links and collect_rows(cast_list_links(spark, sample_dir)) == Counter(links)


def test_historic_casts_scrape(spark, sample_dir, page_casts):
    assert page_casts and collect_rows(
        historic_casts_scrape(spark, sample_dir)
    ) == Counter(page_casts)


def test_casts_backfill_and_missing_casts_register(
    spark, sample_dir, page_casts, tmp_path
):
    past_performances, payload_casts = (
        list(
            normalize_arrow_rows(
                run_duckdb_query(render_statement(name), sample_dir)
            ).elements()
        )
        for name in ("past_performances", "cast_payload_normalise")
    )
    unscraped_ids = {row[1] for row in past_performances} - {
        row[0] for row in page_casts
    }
    expected = Counter((*row, "page") for row in page_casts)
    expected.update(
        (*row, None, "payload") for row in payload_casts if row[0] in unscraped_ids
    )
    missing_ids = unscraped_ids - {row[0] for row in payload_casts}

    assert (
        collect_rows(casts_backfill(spark, sample_dir, store_dir=str(tmp_path)))
        == expected
    )
    missing_casts_df = missing_casts_register(
        spark, sample_dir, store_dir=str(tmp_path)
    )
    assert missing_ids and collect_rows(missing_casts_df) == Counter(
        row for row in past_performances if row[1] in missing_ids
    )


def test_seat_map_extract(spark, sample_dir, pages):
    expected = Counter(
        (page["page_id"], page["venue_id"], *mark)
        for page in pages
        if page["page_kind"] == "seat_map"
        for mark in extract_seat_map_marks(page["tree"])
    )
    assert expected and collect_rows(seat_map_extract(spark, sample_dir)) == expected


def test_page_image_urls(spark, sample_dir, pages):
    expected = Counter()
    for page in pages:
        images = page["tree"].iter("img")
        urls = {image.get(attr, "") for image in images for attr in ("src", "srcset")}
        expected.update(url for url in urls if "http" in url)
    assert expected and dict(page_image_urls(spark, sample_dir).collect()) == expected
