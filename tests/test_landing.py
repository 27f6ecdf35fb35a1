"""Tests for landing-layer payloads, pages and documents. The malformed bodies are synthetic."""

import json

from houselights.plans.landing import screening
from houselights.plans.landing.documents import (
    colour_documents_export,
    snapshot_collection_read,
)
from houselights.plans.landing.images import page_image_urls
from houselights.plans.landing.screening import payload_validation
from tests.support import at, multiset, document, page, payload, collect_rows


def test_validates_and_routes_each_payload(site):
    cases = [
        ("notices", None, "unknown_type", None, False),
        ("notices", None, "unknown_type", None, True),
        ("seats", " \xa0", "empty", None, False),
        ("seats", "[] []", "not_json", None, False),
        ("seats", "null", "wrong_shape", None, False),
        ("seats", '"[]"', "wrong_shape", None, False),
        ("cast", {"data": []}, "wrong_shape", None, False),
        ("prices", [], "no_prices", 0, False),
        ("seats", [], "ok", 0, False),
        ("events", {"data": [1, None], "included": []}, "ok", 2, False),
        ("events", {"data": [1, None], "included": []}, "ok", 2, True),
    ]
    site.land(
        api_payloads=[
            payload(*case[:2], payload_id=payload_id)
            for payload_id, case in enumerate(cases)
        ]
    )

    validation_results = collect_rows(
        site.run(payload_validation),
        "payload_id",
        "verdict",
        "entry_count",
        "is_repeat",
    )
    assert validation_results == multiset(
        *[(payload_id, *case[2:]) for payload_id, case in enumerate(cases)]
    )
    assert collect_rows(site.stored("payloads"), "route") == {
        "unknown": 2,
        "failed": 6,
        "seats": 1,
        "events": 2,
    }


def test_payload_with_very_long_string_is_valid(site):
    site.land(api_payloads=[payload("seats", [{"SeatRow": "x" * 20_100_000}])])
    assert collect_rows(
        site.run(payload_validation), "verdict", "entry_count"
    ) == multiset(("ok", 1))


def test_older_payloads_are_parsed_only_when_latest_is_invalid(site, monkeypatch):
    bodies_by_venue = {1: ["{", [], []], 2: ["{", [], [], "<html>"]}
    site.land(
        api_payloads=[
            payload(
                "seat_statuses",
                body,
                fetched,
                venue_id=venue,
                payload_id=10 * venue + fetched,
            )
            for venue, history in bodies_by_venue.items()
            for fetched, body in enumerate(history)
        ]
    )
    parsed_ids = multiset()
    original_with_verdict = screening.with_verdict

    def spy_with_verdict(payloads):
        parsed_ids.update(collect_rows(payloads, "payload_id"))
        return original_with_verdict(payloads)

    monkeypatch.setattr(screening, "with_verdict", spy_with_verdict)
    latest_df = screening.read_latest_valid_payloads(
        site.work, "seat_statuses", "venue_id"
    )
    assert collect_rows(latest_df, "payload_id") == multiset(12, 22)
    assert parsed_ids == multiset(12, 20, 21, 22, 23)


def test_extracts_image_urls_from_pages(site):
    html = """
        <IMG SRC='http://m/a?w=1&amp;q=2' alt="a > b">
        <img src=http://m/b srcset="http://m/b 1x, http://m/c 2x">
        <img alt="src='http://m/alt'" data-src="http://m/lazy" src="/local.png">
        <img src="HTTP://m/upper">
        <!-- <img src="http://m/comment"> --><script>"<img src='http://m/script'>"</script>
        <a title="<img src='http://m/title'>"><source srcset="http://m/source">
        <image src="http://m/svg">
        <img src="http://m/b"/><img src>"""
    pages = [html, '<img src="http://m/b">', None, ""]
    site.land(site_pages=[page("production", "same", content) for content in pages])

    assert dict(site.run(page_image_urls).collect()) == {
        "http://m/a?w=1&q=2": 1,
        "http://m/b": 2,
        "http://m/b 1x, http://m/c 2x": 1,
    }


def test_snapshot_collection_has_one_row_per_key_across_all_columns(site):
    columns = {
        "name": {"0": "Ada", "1": 7},
        "performance_id": {"0": 12, "1": "012"},
        "timestamp": {"0": 1000, "1": "1000"},
        "is_replacing": {"0": True, "1": "true"},
        "unknown": {"2": None},
        "role": "no object",
    }
    site.land(
        store_documents=[
            document("seen_casts/5", {"data": columns}),
            document("seen_casts/6", {"data": columns}),
            document("seen_casts/6", '{"data": {"name"', written=1),
            document("seen_casts", {"data": columns}),
        ]
    )
    assert collect_rows(site.run(snapshot_collection_read)) == multiset(
        (1, "5", "0", "Ada", None, None, "12", at("1970-01-01 00:00:01"), True),
        (1, "5", "1", None, None, None, "012", None, None),
        (1, "5", "2", None, None, None, None, None, None),
    )


def test_title_colours_round_trip_through_json_export(site):
    colours = {
        'É "x" / y.z\\': "#111111",
        "tides": None,
        "Tides": "#222222",
        "Tides\xa0": "#333333",
        "a\nb]": "#444444",
    }
    site.land(
        store_documents=[
            document("title_colours", colours),
            document("title_colours", "{", venue_id=2),
        ]
    )

    assert dict(site.run(colour_documents_export).drop("venue_id").collect()) == colours
    file_contents = {
        path.read_text(encoding="utf-8").strip()
        for path in site.files("title_colour_files")
    }
    assert file_contents == {
        json.dumps(colours, indent=3, sort_keys=True, ensure_ascii=False),
        "{}",
    }
