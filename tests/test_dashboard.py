"""Test the dashboard outputs: hall maps, boards and pages. The venue is fictional."""

from datetime import date

import pytest

from houselights.domain import SEAT_VIEW_URL
from houselights.plans.casts.seen import seen_casts_refresh
from houselights.plans.events.board import events_board_publish
from houselights.plans.seats.hall_map import hall_map_price_bands
from houselights.plans.tasks.performance_page import performance_page_serve
from houselights.plans.tasks.seats_calls import seats_calls_publish
from tests.support import (
    make_cast_payload,
    at,
    multiset,
    calendar,
    cast,
    document,
    event,
    timestamp_at_hour,
    make_calendar_entry,
    mark,
    to_epoch_nanos,
    price,
    production,
    make_request,
    collect_rows,
    seat,
    make_visit,
    zone,
)

STALLS = "Orchestra Stalls"


def snapshot(*events):
    """Build a snapshot document of main-stage events from (id, title, start) tuples."""
    records = [
        (key, title, to_epoch_nanos(start) // 10**6, "Main Stage")
        for key, title, start in events
    ]
    columns = zip(("performanceId", "title", "timestamp", "location"), zip(*records))
    return document(
        "events_snapshot", {"data": {name: dict(enumerate(c)) for name, c in columns}}
    )


def list_stored_part_files(site):
    return {
        file
        for file in site.store.rglob("part-*")
        if "pages_without_event" not in file.parts
    }


@pytest.fixture
def polled(site):
    """A site with priced polls for two performances, plus a later unpriced poll for the first."""
    return site.land(
        seat_polls=[seat(1), seat(29, 4), seat(1, performance_id=2), seat(1, polled=5)],
        zone_prices=[price(30.5), price(40.0), price(9.0, performance_id=2)],
        zone_listings=[zone(STALLS), zone(STALLS) | {"performance_id": 2}],
        seat_map_marks=[
            mark("seat-1-A-1", STALLS, "10", "4"),
            mark("seat-29-A-1", STALLS, "30", "8"),
            mark("Text", "A"),
        ],
        stored_productions=[production("Tides", 10, "2024-11-01", "19:30:00", "01")],
    )


def test_publishes_map_from_latest_successful_call_per_performance(polled):
    polled.land(
        task_requests=[
            make_request(1, "1", requested_at=timestamp_at_hour(2), status_filter="4"),
            make_request(2, "1", requested_at=timestamp_at_hour(1)),
            make_request(3, "1", requested_at=timestamp_at_hour(5)),
            make_request(4, "2", requested_at=timestamp_at_hour(-1)),
        ]
    )
    header = (1, timestamp_at_hour(0), "Tides", date(2024, 11, 1), "19:30:00")
    stage_position = (20.0, 96.0)
    assert collect_rows(polled.run(seats_calls_publish)) == multiset(
        (
            1,
            1,
            1,
            *header,
            "A1",
            STALLS,
            None,
            10.0,
            4.0,
            "Not available",
            0,
            *stage_position,
        ),
        (1, 29, 1, *header, "A29", STALLS, None, 30.0, 8.0, "£30", 2, *stage_position),
    )
    failed_calls_df = polled.stored("reports/failed_calls")
    assert collect_rows(failed_calls_df, "request_id", "failure") == multiset(
        (3, "no_seats"), (4, "no_poll")
    )
    expected_outputs = {
        ("seats", "view_url"): multiset(
            f"{SEAT_VIEW_URL}1-A-1.jpg", f"{SEAT_VIEW_URL}29-A-1.jpg"
        ),
        ("prices", "price"): multiset(30.5, 40.0),
        ("zones", "zone_name"): multiset(STALLS),
        ("legend", "price_label"): multiset("£30", "£40"),
        ("stage", "far_y"): multiset(126.0),
        ("labels", "label_text"): multiset("A"),
    }
    for (table, column), expected in expected_outputs.items():
        assert collect_rows(polled.stored(f"served_maps/{table}"), column) == expected


def test_call_overwrites_only_its_own_map_unless_stored_map_is_newer(polled):
    def publish_and_collect_seats(performance_ref, hour, status):
        map_df = polled.run(
            seats_calls_publish,
            performance_ref,
            None,
            [status],
            as_of=timestamp_at_hour(hour),
        )
        return collect_rows(map_df.where("colour_no > 0"), "seat_name")

    assert publish_and_collect_seats("2", 1, 0) == multiset("A1")
    assert publish_and_collect_seats("1", 3, 4) == multiset("A29")
    assert publish_and_collect_seats("1", 2, 0) == multiset("A1")
    available_df = polled.stored("served_maps/seats").where("colour_no > 0")
    assert collect_rows(available_df, "performance_id", "seat_name") == multiset(
        (1, "A29"), (2, "A1")
    )


def test_hall_map_can_be_refreshed_for_single_performance(polled):
    assert collect_rows(polled.run(hall_map_price_bands), "performance_id") == multiset(
        2
    )
    polled.land(zone_prices=[price(7.0, polled=5), price(1.0, performance_id=2)])
    polled.land(zone_listings=[zone(STALLS, polled=5)]).run(
        hall_map_price_bands, performance_id=1
    )
    stored_df = polled.stored("hall_maps")
    assert collect_rows(stored_df, "performance_id", "price_label") == multiset(
        (1, "£7"), (2, "£9")
    )


def test_dashboard_feed_reads_snapshot_and_task_feed_publishes_calendar(site):
    site.land(
        api_payloads=[
            calendar(make_calendar_entry("11", "Embers", "2024-11-05T19:30:00Z"))
        ],
        store_documents=[
            snapshot(("1", "Tides", "2024-10-26 18:30")),
            document("title_colours", {"Tides": "#111111"}),
            document("palette", ["#111111", "#222222"]),
        ],
    )
    columns = (
        "feed",
        "panel",
        "title",
        "bar_start_utc",
        "legend_no",
        "kept_colour",
        "colour",
    )
    dashboard_rows = multiset(
        (
            "dashboard",
            "timeline",
            "Tides",
            at("2024-10-26 00:00"),
            1,
            "#111111",
            "#111111",
        ),
        ("dashboard", "week", "Tides", None, None, None, None),
    )
    assert (
        collect_rows(site.run(events_board_publish, "dashboard"), *columns)
        == dashboard_rows
    )
    assert not list_stored_part_files(site)

    task_rows = multiset(
        ("task", "timeline", "Embers", at("2024-11-05 01:00"), 1, None, "#111111")
    )
    assert (
        collect_rows(site.run(events_board_publish), *columns)
        == dashboard_rows + task_rows
    )
    assert collect_rows(site.stored("timeline"), "title") == multiset("Embers")
    assert collect_rows(site.work.title_colours.read()) == multiset(
        (1, "Embers", "#111111")
    )


def test_single_page_served_from_stored_seen_casts_matches_batch_output(site):
    page_views = [(7, "2"), (7, "02"), (None, "2"), (7, "3"), (7, "4")]
    site.land(
        task_requests=[
            make_request(n, ref, viewer_id=viewer)
            for n, (viewer, ref) in enumerate(page_views)
        ],
        store_documents=[
            snapshot(*[(str(n), "Tides", f"2024-11-0{n} 19:30") for n in (1, 2, 3)])
        ],
        api_payloads=[make_cast_payload(2, ("1", "Ada", "Lead"))],
        stored_events=[event("9", "2024-01-10 19:30", "Embers")],
        stored_casts=[cast("9", "Ada", "Friend")],
        seen_times=[make_visit(7, "2024-01-10 19:30")],
    )
    common_fields = "2", "Lead", "Ada", "Tides", at("2024-11-02 19:30"), "1", "3", True
    viewer_rows = multiset((7, *common_fields, True, "Embers (Friend) (2024/01)"))
    assert collect_rows(site.run(performance_page_serve)) == viewer_rows + multiset(
        (None, *common_fields, False, None),
        (
            7,
            "3",
            None,
            None,
            "Tides",
            at("2024-11-03 19:30"),
            "2",
            None,
            False,
            False,
            None,
        ),
    )
    assert collect_rows(site.stored("reports/pages_without_event")) == multiset(
        (7, "4")
    )

    site.run(seen_casts_refresh)
    files_before = list_stored_part_files(site)
    site.land(stored_casts=[cast("9", "Ada", "Not stored yet")])
    assert (
        collect_rows(site.run(performance_page_serve, "2", viewer_id=7)) == viewer_rows
    )
    assert list_stored_part_files(site) == files_before
