"""Tests for incremental runs on a store populated by earlier runs. All names are fictional."""

import os
import time
from datetime import date

import pytest

from houselights.__main__ import jobs
from houselights.plans.casts.historic import historic_casts_scrape
from houselights.plans.casts.upkeep import casts_backfill, missing_casts_register
from houselights.plans.events.merge import events_store_merge
from houselights.plans.events.productions import productions_refresh
from houselights.plans.events.snapshots import (
    events_snapshot_or_source,
    events_snapshot_publish,
)
from houselights.plans.events.soonest import upcoming_day_and_week
from houselights.plans.events.upkeep import events_store_dedupe
from houselights.plans.tasks import events_task, seats_task
from houselights.sources.tables import Table
from tests.support import (
    make_cast_payload,
    at,
    multiset,
    calendar,
    cast,
    event,
    timestamp_at_hour,
    index,
    make_cast_list_url,
    make_calendar_entry,
    mark,
    page,
    payload,
    get_physical_plan,
    price,
    make_production_page,
    make_request,
    collect_rows,
    seat,
    section,
    make_visit,
    zone,
)

FIRST = "2024-11-01T19:30:00Z"
SECOND = "2024-11-02T19:30:00Z"
STREAMING_JOBS = [name for name in jobs() if name.startswith("stream_")]


def land_venue(site, venue_id):
    """Land all inputs except seat map marks for a venue and one performance with the same ID."""
    ids = {"venue_id": venue_id, "performance_id": venue_id}
    site.land(
        seat_polls=[seat(1, 5, **ids), seat(1, 0, 1, **ids), seat(2, 0, 1, **ids)],
        zone_prices=[price(10.0 * venue_id, polled=1, performance_id=venue_id)],
        zone_listings=[zone("Balcony", polled=1) | {"performance_id": venue_id}],
        api_payloads=[
            payload(
                "seat_statuses",
                [{"Id": 0, "StatusCode": f"F{venue_id}"}],
                venue_id=venue_id,
            ),
            calendar(
                make_calendar_entry(f"1{venue_id}", "Tides", FIRST), venue_id=venue_id
            ),
            make_cast_payload(
                venue_id,
                ("1", f"ADA WINTER {'I' * 9 * venue_id}", "Lead"),
                venue_id=venue_id,
            ),
        ],
        stored_events=[event(f"{venue_id}0", "2024-01-10 19:30", venue_id=venue_id)],
        stored_casts=[
            cast(f"{venue_id}0", f"Ada Winter {'i' * 9 * venue_id}", venue_id=venue_id)
        ],
        seen_times=[make_visit(1, "2024-01-10 19:30") | {"venue_id": venue_id}],
        task_requests=[
            make_request(
                venue_id,
                str(venue_id),
                viewer_id=1,
                requested_at=timestamp_at_hour(9),
                venue_id=venue_id,
            )
        ],
    )


def land_seat_map_marks(site, venue_id):
    marks = [mark("seat-1-A-1", "Balcony"), mark("syos-custom-icon-2", "Balcony")]
    site.land(seat_map_marks=[row | {"venue_id": venue_id} for row in marks])


@pytest.mark.parametrize(
    "name",
    [
        "seats_task_run",
        "hall_map_price_bands",
        "seats_calls_publish",
        "cast_sheet_with_full_history",
        "events_snapshot_publish",
    ],
)
def test_incremental_run_matches_full_refresh(site, name):
    job = jobs()[name]
    land_venue(site, 1)
    land_seat_map_marks(site, 1)
    land_seat_map_marks(site, 2)
    initial_rows = collect_rows(site.run(job))
    land_venue(site, 2)
    land_venue(site, 9)
    land_seat_map_marks(site, 9)

    full_refresh_rows = collect_rows(site.run(job, store_dir=None))
    assert collect_rows(site.run(job)) == full_refresh_rows
    assert full_refresh_rows.total() == 3 * initial_rows.total() > 0


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_ingests_new_files_with_year_old_modification_times(site, name):
    land_venue(site, 1)
    initial_rows = collect_rows(site.run(jobs()[name]))
    files_before = set(site.data.glob("*/*.parquet"))
    land_venue(site, 2)
    for file in set(site.data.glob("*/*.parquet")) - files_before:
        os.utime(file, (time.time() - 366 * 86_400,) * 2)

    new_row_count = {
        "stream_latest_seat_state": 2,
        "stream_availability_windows": 2,
    }.get(name, 1)
    assert (
        collect_rows(site.run(jobs()[name])).total()
        == initial_rows.total() + new_row_count
    )


def test_cancelled_events_are_removed_from_snapshot_and_dashboard_tables(site):
    tomorrow = "2024-10-25T10:00:00Z"
    site.land(
        api_payloads=[
            calendar(make_calendar_entry("10", "Tides", tomorrow), venue_id=n)
            for n in (1, 2, 9)
        ]
    )
    site.run(events_task.events_task_run)
    cancelled_entry = make_calendar_entry("10", "Tides", tomorrow, isCancelled=True)
    site.land(
        api_payloads=[calendar(cancelled_entry, fetched=1, venue_id=n) for n in (1, 9)]
    )

    counts_df = site.run(events_task.events_task_run)
    assert collect_rows(counts_df, "venue_id", "snapshot_rows") == multiset(
        (1, 0), (2, 1), (9, 0)
    )
    assert collect_rows(site.run(events_snapshot_or_source), "venue_id") == multiset(2)
    for name in ("timeline", "timeline_legend", "timeline_axes", "title_colours"):
        assert collect_rows(site.stored(name), "venue_id") == multiset(2)
    assert collect_rows(site.stored("upcoming"), "venue_id", "horizon") == multiset(
        (2, "day"), (2, "week")
    )


def test_published_snapshot_drops_venues_removed_from_events_table(site):
    site.land(
        stored_events=[event("1", "2024-11-01 19:30"), event("2", None, venue_id=2)]
    )
    site.run(events_snapshot_publish)
    site.run(events_store_dedupe)
    assert collect_rows(
        site.run(events_snapshot_publish), "performance_id"
    ) == multiset("1")


def test_rerun_completes_interrupted_run_and_processes_new_data(site, monkeypatch):
    def raise_interrupt(*_args):
        raise KeyboardInterrupt

    site.land(api_payloads=[calendar(make_calendar_entry("10", "Tides", FIRST))])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(events_task, "save_events", raise_interrupt)
        site.run(events_task.events_task_run)
    site.land(
        api_payloads=[
            calendar(make_calendar_entry("11", "Embers", SECOND), fetched=1),
            calendar(make_calendar_entry("12", "Frost", FIRST), venue_id=2),
        ]
    )

    counts_df = site.run(events_task.events_task_run)
    assert collect_rows(
        counts_df, "venue_id", "snapshot_rows", "event_rows"
    ) == multiset((1, 1, 2), (2, 1, 1))


def test_merge_inserts_event_after_2262_without_replacing_undated_rows(site):
    site.land(
        api_payloads=[
            calendar(make_calendar_entry("10", "Tides", "2999-01-01T19:30:00Z"))
        ],
        stored_events=[event("1", None)],
    )
    assert collect_rows(
        site.run(events_store_merge), "starts_utc", "origin"
    ) == multiset((None, "stored"), (at("2999-01-01 19:30"), "new_production"))


def test_new_event_writes_one_partition_once_and_reads_prune_other_quarters(
    site, monkeypatch
):
    start_times = "2024-01-10 19:30", "2024-10-25 19:30", "2025-01-10 19:30"
    site.land(
        stored_events=[
            event("1", start, venue_id=n) for start in start_times for n in (1, 9)
        ]
    )
    site.work.events.create()
    files_before = site.files("events")
    written_paths = []
    original_write = Table._write

    def spy_write(table, *args):
        written_paths.append(table.path)
        original_write(table, *args)

    monkeypatch.setattr(Table, "_write", spy_write)
    site.land(
        api_payloads=[calendar(make_calendar_entry("11", "Embers", FIRST), venue_id=9)]
    )
    site.run(events_store_merge)
    changed_partitions = {
        file.parent.relative_to(site.store)
        for file in files_before ^ site.files("events")
    }
    assert list(map(str, changed_partitions)) == [
        "events/quarter=2024-10-01/venue_bucket=1"
    ]
    assert written_paths.count(site.work.events.path) == 1
    assert not (site.store / "events.staged").exists()

    for file in site.files("events") - site.files("events/quarter=2024-10-01"):
        file.write_text("not Parquet")
    upcoming_df = site.run(upcoming_day_and_week)
    assert collect_rows(upcoming_df, "venue_id") == multiset(1, 9)
    assert "PartitionFilters: []" not in get_physical_plan(upcoming_df)


def test_production_without_page_is_rewritten_only_when_changed(site):
    site.land(
        api_payloads=[
            calendar(make_calendar_entry(f"1{n}", "Tides", FIRST), venue_id=n)
            for n in (1, 9)
        ]
    )
    site.run(events_store_merge)
    files_before = site.files("events")

    updated_entry = make_calendar_entry(
        "19", "Tides", FIRST, carouselDescription="Sold out"
    )
    site.land(api_payloads=[calendar(updated_entry, fetched=1, venue_id=9)])
    site.run(events_store_merge)
    assert {file.parent.name for file in files_before ^ site.files("events")} == {
        "venue_bucket=1"
    }
    assert collect_rows(
        site.stored("events"), "venue_id", "carousel_description"
    ) == multiset((1, None), (9, "Sold out"))


def test_seats_task_rewrites_only_performances_with_changed_input(site):
    for venue_id in (1, 5000):
        land_venue(site, venue_id)
        land_seat_map_marks(site, venue_id)
    job = seats_task.seats_task_run
    columns = ("performance_id", "price")
    assert collect_rows(site.run(job), *columns) == multiset(
        *[(1, 10), (5000, 50_000)] * 2
    )
    files_before = site.files("seats")
    site.run(job)
    assert site.files("seats") == files_before

    site.land(zone_prices=[price(7.0, polled=1, performance_id=5000)])
    assert collect_rows(site.run(job), *columns) == multiset(*[(1, 10), (5000, 7)] * 2)
    assert len(files_before) == 2 and len(files_before & site.files("seats")) == 1
    assert collect_rows(
        site.run(job, available_statuses=[4]), "is_available"
    ) == multiset(*[False] * 4)


def test_second_production_on_shared_page_is_deferred_to_next_refresh(site):
    site.land(
        api_payloads=[
            calendar(
                make_calendar_entry("10", "Tides", FIRST),
                make_calendar_entry("11", "Embers", SECOND, slug="p10"),
            )
        ],
        site_pages=[make_production_page(10, (1, FIRST), (2, SECOND))],
    )
    for expected_ids in ([10], [11], []):
        inserted_df = site.run(productions_refresh).where("change_kind = 'inserted'")
        assert collect_rows(inserted_df, "production_id", "local_date") == multiset(
            *[
                (production_id, date(2024, 11, day))
                for production_id in expected_ids
                for day in (1, 2)
            ]
        )


def test_casts_backfill_reflects_new_pages_and_later_as_of_time(site):
    site.land(
        api_payloads=[
            make_cast_payload(performance_id, ("1", "Bo", "Lead"))
            for performance_id in (1, 2)
        ],
        stored_events=[event("1", "2024-01-10 19:30"), event("2", "2024-11-01 19:30")],
    )
    columns = ("performance_id", "artist_name", "origin")
    later_as_of = at("2024-12-01")
    assert collect_rows(site.run(casts_backfill), *columns) == multiset(
        ("1", "Bo", "payload")
    )

    pages = page("cast_index", "a", index(1)), page(
        "cast_list", make_cast_list_url(1), section("Lead", "Ada")
    )
    site.land(site_pages=pages).run(historic_casts_scrape)
    assert site.run(missing_casts_register, as_of=later_as_of).isEmpty()
    assert collect_rows(
        site.run(casts_backfill, as_of=later_as_of), *columns
    ) == multiset(("1", "Ada", "page"), ("2", "Bo", "payload"))
