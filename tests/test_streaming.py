"""Test that streaming output is unaffected by late data, duplicates, batching and restarts."""

import random
from collections import Counter

import duckdb
import pytest
from pyspark.errors import StreamingQueryException

from houselights.sources.tables import Table
from houselights.statements import render_statement
from houselights.streaming import alerts
from houselights.streaming.alerts import stream_seat_release_alerts
from houselights.streaming.casts import stream_cast_upsert
from houselights.streaming.events import stream_new_events, stream_performance_dedupe
from houselights.streaming.seats import (
    stream_availability_windows,
    stream_latest_seat_state,
    stream_poll_price_join,
)
from tests.support import (
    make_cast_payload,
    multiset,
    calendar,
    cast,
    event,
    timestamp_at_hour,
    make_calendar_entry,
    payload,
    price,
    collect_rows,
    seat,
)


def interrupt_stream_before_commit(site, job, monkeypatch):
    """Run a stream that fails after updating its table, but before Spark commits the batch."""
    original_update = Table.update

    def update_then_fail(*args):
        original_update(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Table, "update", update_then_fail)
        site.run(job, files_per_batch=1)


@pytest.mark.parametrize(
    "job",
    [
        stream_latest_seat_state,
        stream_seat_release_alerts,
        stream_availability_windows,
        stream_poll_price_join,
    ],
)
def test_out_of_order_polls_with_restart_match_batch_result(site, monkeypatch, job):
    rng = random.Random(6)
    polls = [
        (performance_id, hour)
        for performance_id in (1, 900_000)
        for hour in (0, 0.5, 1, 30, 31, 60)
    ]
    seats = [
        seat(
            seat_id,
            rng.choice([0, 0, 4, 5, 13, None]),
            hour,
            performance_id=performance_id,
            zone_id=rng.choice([1, 2, None]),
        )
        for performance_id, hour in polls
        for seat_id in range(8)
    ]
    prices = [
        price(
            rng.choice([9.5, 20.0, 35.0, None]),
            zone_id,
            hour,
            performance_id=performance_id,
        )
        for performance_id, hour in polls
        for zone_id in (1, 1, 2)
    ]
    for _ in range(3):
        site.land(
            seat_polls=rng.choices(seats, k=60), zone_prices=rng.choices(prices, k=15)
        )

    interrupt_stream_before_commit(site, job, monkeypatch)
    result_df = site.run(job, files_per_batch=1)

    with duckdb.connect() as conn:
        for table in ("seat_polls", "zone_prices"):
            conn.sql(
                f"CREATE VIEW {table} AS FROM '{site.data}/{table}.parquet/*.parquet'"
            )
        expected = Counter(conn.sql(render_statement(job.__name__)).fetchall())
    assert expected and collect_rows(result_df) == expected


def test_late_poll_updates_alert_without_rewriting_other_buckets(site):
    site.land(
        seat_polls=[
            seat(1, status, hour, performance_id=performance_id)
            for performance_id in (1, 900_000)
            for status, hour in ((5, 0), (0, 9))
        ]
    )
    assert collect_rows(
        site.run(stream_seat_release_alerts), "released_at"
    ) == multiset(timestamp_at_hour(9), timestamp_at_hour(9))
    files_before = site.files("release_alerts")

    site.land(seat_polls=[seat(1, 4, 3)])
    assert collect_rows(
        site.run(stream_seat_release_alerts), "performance_id", "released_at"
    ) == multiset((1, timestamp_at_hour(3)), (900_000, timestamp_at_hour(9)))
    assert len(files_before & site.files("release_alerts")) == 1


def test_in_order_polls_reprocess_only_latest_observation(site, monkeypatch):
    statuses = [5, 0] * 9 + [7]
    site.land(
        seat_polls=[seat(1, status, hour) for hour, status in enumerate(statuses)]
    )
    site.run(stream_seat_release_alerts)
    captured_poll_times = []
    original_release_alerts = alerts.release_alerts

    def spy_release_alerts(observations_df):
        captured_poll_times.append(collect_rows(observations_df, "polled_at"))
        return original_release_alerts(observations_df)

    monkeypatch.setattr(alerts, "release_alerts", spy_release_alerts)
    site.land(seat_polls=[seat(1, 4, 30)])

    assert collect_rows(site.run(stream_seat_release_alerts), "previous_status_id") == {
        5: 9,
        7: 1,
    }
    assert captured_poll_times == [
        multiset(timestamp_at_hour(18), timestamp_at_hour(30))
    ]


def test_follow_mode_processes_files_that_arrive_while_running(site, monkeypatch):
    original_update = Table.update
    pending_rows = [seat(1, 5, 1)]

    def update_then_land(*args):
        original_update(*args)
        if not pending_rows:
            raise RuntimeError("enough")
        site.land(seat_polls=[pending_rows.pop()])

    site.land(seat_polls=[seat(1)])
    monkeypatch.setattr(Table, "update", update_then_land)
    with pytest.raises(StreamingQueryException, match="enough"):
        site.run(stream_latest_seat_state, follow_seconds=1)
    assert collect_rows(site.stored("seat_states"), "seat_status_id") == multiset(5)


def test_event_keeps_earliest_listing_even_if_it_arrives_late(site, monkeypatch):
    first_start = "2024-11-01T19:30:00Z"
    second_start = "2024-11-02T19:30:00Z"
    site.land(
        api_payloads=[
            calendar(
                make_calendar_entry(
                    "10", "Second title", first_start, second_start, locations=()
                ),
                fetched=5,
            )
        ]
    )
    site.run(stream_new_events)
    site.land(
        api_payloads=[
            calendar(
                make_calendar_entry("10", "First title", first_start, locations=())
            ),
            payload("events", "<html>"),
        ]
    )
    interrupt_stream_before_commit(site, stream_new_events, monkeypatch)
    files_before = site.files("first_listings")
    site.land(
        api_payloads=[
            calendar(
                make_calendar_entry(
                    "10", "Third title", first_start, second_start, locations=()
                ),
                fetched=9,
            )
        ]
    )

    assert collect_rows(
        site.run(stream_new_events), "day(starts_utc)", "title", "first_fetched_at"
    ) == multiset(
        (1, "First title", timestamp_at_hour(0)),
        (2, "Second title", timestamp_at_hour(5)),
    )
    assert site.files("first_listings") == files_before
    assert collect_rows(
        site.stored("reports/first_listings_unreadable"), "verdict"
    ) == multiset("not_json")


def test_upsert_replaces_entire_cast_only_with_newer_valid_payload(site, monkeypatch):
    site.land(
        stored_casts=[
            cast("1", "Stored"),
            cast("01", " Other id"),
            cast("2", "Stored"),
        ],
        api_payloads=[
            make_cast_payload(1, *[("1", "Ada", "Lead")] * 2, fetched=5),
            make_cast_payload(2, ("1", "Bo", "Lead")),
        ],
    )
    site.run(stream_cast_upsert)
    late = make_cast_payload(1, ("1", "Late", "Lead"))
    empty = make_cast_payload(1, fetched=8)
    malformed = payload("cast", "{", 9, performance_id=1)
    site.land(
        api_payloads=[
            late,
            empty,
            malformed,
            make_cast_payload(2, ("1", "Cy", "Lead"), fetched=1),
        ]
    )
    interrupt_stream_before_commit(site, stream_cast_upsert, monkeypatch)

    assert collect_rows(
        site.run(stream_cast_upsert), "performance_id", "artist_name"
    ) == multiset(("1", "Ada"), ("1", "Ada"), ("01", " Other id"), ("2", "Cy"))


def test_performances_are_deduplicated_across_runs(site):
    site.land(
        stored_events=[
            event("123", "2025-01-01"),
            event("123", "2025-01-01"),
            event(None, None),
        ]
    )
    site.run(stream_performance_dedupe)
    site.land(
        stored_events=[
            event("123", "2020-01-01", "Late copy"),
            event("0123", None, "Undated"),
        ]
    )

    assert collect_rows(
        site.run(stream_performance_dedupe), "performance_id", "title"
    ) == multiset(("123", "Tides"), ("0123", "Undated"))
