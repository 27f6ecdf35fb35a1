"""Tests comparing full job outputs with hand-calculated results on small synthetic datasets."""

from datetime import date

import pytest

from houselights.__main__ import jobs
from houselights.domain import BOOKING_URL, EVENT_URL, SEAT_MAP_URL, SEAT_VIEW_URL
from tests.support import (
    make_cast_payload,
    at,
    multiset,
    calendar,
    cast,
    event,
    timestamp_at_hour,
    make_calendar_entry,
    mark,
    to_epoch_nanos,
    price,
    production,
    make_production_page,
    make_request,
    collect_rows,
    seat,
    make_visit,
    zone,
)

JOBS = jobs()
JANUARY = "2024-01-10 19:30"
JULY = "2024-07-01 18:30"
FIRST = "2024-11-01 19:30"
SECOND = "2024-11-02 12:00"
STALLS = "Orchestra Stalls"


def result(site, job_name):
    return collect_rows(site.run(JOBS[job_name]))


def make_cast_replacement(
    performance_id, artist, replaced_artist, role="Lead", **overrides
):
    return cast(
        performance_id,
        artist,
        role,
        is_replacing=True,
        replaced_name=replaced_artist,
        **overrides,
    )


@pytest.fixture
def company(site):
    """Ada is replaced twice by Bo and once by Cy. Only performances 1 and 2 have events."""
    return site.land(
        stored_events=[
            event("1", JANUARY),
            event("2", JULY, "Embers"),
            event("2", JULY, "Embers"),
        ],
        stored_casts=[
            *[cast("1", "Ada")] * 2,
            cast("1", "Bo", "Friend", season_id="72"),
            cast("1", "House Chorus", None),
            make_cast_replacement("2", " Bo", "Ada"),
            make_cast_replacement("3", "Bo", "Ada ", venue_id=2, season_id="72"),
            make_cast_replacement("4", "Cy", "Ada", "Conductor"),
        ],
        seen_times=[
            make_visit(7, JANUARY),
            make_visit(7, "2024-07-01 19:30"),
            make_visit(8, JANUARY),
        ],
    )


def test_artist_careers(company):
    assert result(company, "artist_careers") == multiset(
        ("Ada", 1, 1, 0, "Lead", at(JANUARY), at(JANUARY)),
        ("Bo", 3, 2, 2, "Lead", at(JANUARY), at(JULY)),
        ("Cy", 1, 1, 1, "Conductor", None, None),
    )


def test_cast_replacements(company):
    expected_pairs = multiset(("Ada", "Bo", 2, 2 / 3, 1), ("Ada", "Cy", 1, 1 / 3, 2))
    assert result(company, "replacement_pairs") == expected_pairs
    assert result(company, "casts_table_replace_append") == multiset(
        ("2", 1, "Lead", " Bo", "Ada", None), ("3", 2, "Lead", "Bo", "Ada ", "72")
    )


def test_previously_seen_artists_requires_exact_name_match(company):
    members = ("1", "Bo", "King"), ("2", "Di", "Queen"), ("3", "House Chorus", None)
    company.land(
        api_payloads=[make_cast_payload(5, *members)],
        task_requests=[
            make_request(1, "5", viewer_id=7),
            make_request(2, "5", viewer_id=7),
            make_request(3, "5"),
        ],
    )
    assert result(company, "previously_seen_artists") == multiset(
        (7, "5", "Bo", "1", "Tides", at(JANUARY), "Friend", False)
    )


def test_performance_card_lookup(company):
    company.land(
        task_requests=[
            make_request(1, "2"),
            make_request(2, "02"),
            make_request(3, "soonest"),
        ]
    )
    expected_urls = f"{BOOKING_URL}2", f"{SEAT_MAP_URL}2"
    assert result(company, "performance_card_lookup") == multiset(
        (1, True, "Embers", "Monday, July 1, 2024", "19:30", *expected_urls),
        (2, False, *[None] * 5),
    )


def test_production_report_avoids_join_fan_out(company):
    company.land(
        stored_events=[
            event("2", None, None, production_id=11),
            event(None, None, production_id=12),
        ],
        task_requests=[
            make_request(1, "1"),
            make_request(2, "01"),
            make_request(3, "[1]"),
            make_request(4, "2"),
        ],
        seat_polls=[
            seat(3),
            *[seat(1, 0, 1)] * 2,
            seat(2, 5, 1),
            seat(1, performance_id=2),
        ],
    )
    assert result(company, "production_report") == multiset(
        (1, 10, "Embers", at(JANUARY), at(JULY), 2, 2, 1, 2, 3, 3, 2),
        (1, 11, None, None, None, 1, 1, 1, 1, 1, 1, 1),
        (1, 12, "Tides", None, None, 0, 0, 0, 0, 0, 0, 0),
    )


def test_detects_new_performances_and_new_productions(site):
    first_start, second_start = (
        f"{start.replace(' ', 'T')}:00Z" for start in (FIRST, SECOND)
    )
    site.land(
        api_payloads=[
            calendar(
                make_calendar_entry("10", "Tides", first_start, second_start),
                make_calendar_entry("11", "Embers", first_start),
            )
        ],
        site_pages=[make_production_page(10, (2, second_start))],
        stored_productions=[production("Tides", 10, "2024-11-01", "19:30:00", "01")],
    )
    tides_url, embers_url = (
        f"{EVENT_URL}p{production_id}-dates" for production_id in (10, 11)
    )
    assert result(site, "events_with_performance_ids") == multiset(
        (1, "event", 10, "Main Stage", at(FIRST), "01", "Tides", tides_url, False),
        (1, "event", 10, "Main Stage", at(SECOND), "2", "Tides", tides_url, False),
        (1, "event", 11, "Main Stage", at(FIRST), None, "Embers", embers_url, True),
    )
    assert result(site, "new_title_classes") == multiset(
        (1, "Tides", "new_performances", 1, at(SECOND)),
        (1, "Embers", "new_production", 1, at(FIRST)),
    )


def test_soonest_performances_and_timeline(site):
    site.land(
        stored_events=[
            event("1", JULY),
            *[event("9", FIRST)] * 2,
            event("10", FIRST, "Embers"),
            event("3", SECOND, "Friends Rehearsals"),
            event("4", FIRST, "Aside", location_name="Studio"),
        ]
    )
    expected_soonest = multiset((1, 0, "10", at(FIRST)), (1, 1, "9", at(FIRST)))
    assert result(site, "soonest_performances_store") == expected_soonest
    assert result(site, "timeline_legend") == multiset(
        (1, "Embers", 1, at("2024-11-01 01:00"), 1),
        (1, "Tides", 2, at("2024-11-01 01:00"), 2),
        (1, "Friends Rehearsals", 3, at("2024-11-02 01:00"), 1),
    )
    axis_range = at("2024-10-24 06:00"), at("2024-11-03 23:00")
    assert result(site, "timeline_axes") == multiset(
        (1, "12:00:00", "12:00", 1, *axis_range),
        (1, "19:30:00", "19:30", 2, *axis_range),
    )


def test_productions_view_decodes_values_and_tolerates_malformed_input(site):
    raw_fields = {
        "timestamp_ns": to_epoch_nanos(FIRST) - 400_000_000,
        "location_name": "Main+Stage",
    }
    site.land(
        stored_productions=[
            production(
                "Caf%C3%A9+Tides",
                10,
                "2024-11-01",
                "19:30:00.000000",
                "01",
                **raw_fields,
            ),
            production("100%+sure", 11, "2024-02-30", "19:30:00", 2),
        ]
    )
    assert result(site, "productions_view") == multiset(
        (
            1,
            "Café Tides",
            10,
            date(2024, 11, 1),
            "19:30:00",
            "01",
            "Main Stage",
            at(FIRST),
        ),
        (1, "100%+sure", 11, None, None, "2", None, None),
    )


@pytest.fixture
def polls(site):
    """Four polls over three local days. Seat 1 is sold, then returned; seat 29 ends in a basket."""
    poll_hours = 0, 22, 23, 50
    statuses_by_seat = {1: (0, 0, 5, 0), 29: (5, None, 0, 4)}
    seat_rows = [
        seat(seat_id, status, poll_hour)
        for seat_id, statuses in statuses_by_seat.items()
        for status, poll_hour in zip(statuses, poll_hours)
    ]
    return site.land(
        seat_polls=[*seat_rows, seat_rows[0]],
        zone_prices=[price(20.0), price(20.0, polled=22), price(90.0, polled=50)]
        + [price(25.0, polled=23, is_enabled=False), price(15.0, polled=50)],
        zone_listings=[zone(STALLS, polled=50)],
        seat_map_marks=[
            mark("seat-1-A-1", STALLS, "10", "4"),
            mark("seat-29-A-1", STALLS, "30", "8"),
        ],
    )


def test_availability_history_tracks_changes_between_polls(polls):
    assert result(polls, "availability_history") == multiset(
        (1, timestamp_at_hour(0), 2, 1, 0, None, 1),
        (1, timestamp_at_hour(22), 2, 1, 0, 0, 1),
        (1, timestamp_at_hour(23), 2, 1, 0, 0, 1),
        (1, timestamp_at_hour(50), 2, 1, 1, 0, 1),
    )
    polls.land(seat_polls=[seat(1, 5, 30)])
    changes = collect_rows(
        polls.run(JOBS["availability_history"]), "free_change", "lowest_free_so_far"
    )
    assert changes == multiset((None, 1), (0, 1), (0, 1), (-1, 0), (1, 0))


def test_seat_availability_intervals(polls):
    assert result(polls, "seat_free_spells") == multiset(
        (
            1,
            1,
            1,
            timestamp_at_hour(0),
            timestamp_at_hour(22),
            2,
            timestamp_at_hour(23),
            5,
            False,
        ),
        (1, 1, 1, timestamp_at_hour(50), timestamp_at_hour(50), 1, None, None, True),
        (
            1,
            29,
            1,
            timestamp_at_hour(23),
            timestamp_at_hour(23),
            1,
            timestamp_at_hour(50),
            4,
            True,
        ),
    )


def test_zone_price_validity_intervals(polls):
    assert result(polls, "zone_price_history") == multiset(
        (1, 1, timestamp_at_hour(0), timestamp_at_hour(23), 20.0, 2),
        (1, 1, timestamp_at_hour(23), timestamp_at_hour(50), None, 1),
        (1, 1, timestamp_at_hour(50), None, 15.0, 1),
    )


def test_sales_ledger_uses_price_when_seat_was_available(polls):
    assert result(polls, "ticket_sales_ledger") == multiset(
        (1, date(2024, 10, 1), 0, 0, 0, 0.0, 0.0, 0),
        (1, date(2024, 10, 2), 1, 1, 1, 20.0, 0.0, 0),
        (1, date(2024, 10, 3), 0, 1, 0, 0.0, 15.0, -1),
    )


def test_stage_box_cheapest_seats_and_seat_requests_use_latest_poll(polls):
    polls.land(
        stored_events=[event("1", FIRST), event("01", SECOND)],
        task_requests=[
            make_request(1, "1"),
            make_request(2, "1", status_filter="5"),
            make_request(3, "2"),
        ],
    )
    assert result(polls, "stage_box") == multiset(
        (1, timestamp_at_hour(50), 2, 10.0, 30.0, 20.0, 126.0, 66.0, 96.0)
    )
    assert result(polls, "cheapest_upcoming_seats") == multiset(
        (1, 1, "Tides", at(FIRST), 1, 1, "A1", STALLS, 15.0)
    )
    assert result(polls, "seats_requests_answer") == multiset(
        (1, 1, timestamp_at_hour(50), 2, 15.0),
        (2, 1, timestamp_at_hour(50), 0, None),
        (3, 2, None, None, None),
    )


def test_text_positions_and_seat_view_urls(site):
    site.land(
        seat_map_marks=[
            mark("Text", "A", "-1.5", "10"),
            mark("Text", "B", "x"),
            mark("text", "C"),
        ],
        seat_polls=[
            seat(1),
            seat(1, polled=1, seat_row="Box 30"),
            seat(2, seat_row=None),
        ],
    )
    assert result(site, "text_positions_load") == multiset((1, "A", -1.5, 10.0, 8.5))
    assert result(site, "seat_view_urls") == multiset(
        (1, 1, "Box 301", f"{SEAT_VIEW_URL}1-Box_30-1.jpg"), (1, 2, None, None)
    )


def test_most_polled_requires_at_least_one_percent_of_rows(site):
    row_counts = {1: 197, 2: 2, 3: 1}
    site.land(
        seat_polls=[
            seat(1, performance_id=key)
            for key in row_counts
            for _ in range(row_counts[key])
        ]
    )
    assert result(site, "approx_most_polled") == multiset((1, 197, 200), (2, 2, 200))
