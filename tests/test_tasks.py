"""End-to-end tests for the events and seats tasks, task dispatch and the CLI on synthetic data."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

from houselights.__main__ import main
from houselights.plans.events import merge
from houselights.plans.tasks import events_task
from houselights.plans.tasks.dispatch import (
    TaskRefused,
    run_task,
    task_requests_dispatch,
)
from houselights.plans.tasks.requests import status_filter_parse
from tests.support import (
    make_cast_payload,
    multiset,
    calendar,
    cast,
    document,
    event,
    make_calendar_entry,
    mark,
    price,
    production,
    make_production_page,
    make_request,
    collect_rows,
    seat,
    stages_run,
    make_visit,
    zone,
)

PAST = "2024-01-10T19:30:00Z"
COMING = "2024-11-01T19:30:00Z"
UNLISTED = "2024-11-02T19:30:00Z"

# Each tuple holds the venue ID, then its row counts for the snapshot, productions, events,
# soonest list, title colours, casts, seen events and seen casts.
EXPECTED_COUNTS = multiset((1, 3, 2, 3, 1, 1, 2, 1, 2), (2, 0, 0, 0, 0, 0, 0, 0, 0))


@pytest.fixture
def season(site):
    """One new production and no stored tables. Venue 2 has an empty calendar; venue 3 has none."""
    return site.land(
        api_payloads=[
            calendar(make_calendar_entry("10", "Tides", PAST, COMING, UNLISTED)),
            calendar(venue_id=2),
            make_cast_payload(5, ("1", "Ada", "Lead"), ("2", "Bo", "Friend")),
        ],
        site_pages=[make_production_page(10, (5, PAST), (1, COMING))],
        seen_times=[make_visit(1, "2024-01-10 19:30")],
        store_documents=[
            document("soonest", {"0": "77"}, venue_id=venue_id) for venue_id in (2, 3)
        ],
    )


def test_events_task_initial_load_feeds_seats_task(season):
    assert collect_rows(season.run(run_task, "events")) == EXPECTED_COUNTS
    assert collect_rows(season.work.soonest.read()) == multiset(
        (1, 0, "1"), (3, 0, "77")
    )

    season.land(
        seat_polls=[seat(1), seat(1, performance_id=2)],
        zone_prices=[price(10.0)],
        zone_listings=[zone("Balcony")],
        seat_map_marks=[mark("seat-1-A-1", "Balcony")],
    )
    assert collect_rows(
        season.run(run_task, "seats", "soonest", venue_id=1),
        "performance_id",
        "seat_name",
        "price",
    ) == multiset((1, "A1", 10.0))
    details_df = season.stored("served_maps/details")
    assert collect_rows(
        details_df, "performance_id", "title", "local_time"
    ) == multiset((1, "Tides", "19:30:00"))


def test_resumed_run_matches_uninterrupted_run(season, monkeypatch):
    def raise_interrupt(*_args):
        raise KeyboardInterrupt

    # The first interrupted run stores the production, so a fresh run would not detect it as new.
    for module, step_name in (
        (merge, "events_to_save"),
        (events_task, "publish_seen_casts"),
    ):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(module, step_name, raise_interrupt)
            season.run(events_task.events_task_run)

    assert collect_rows(season.run(events_task.events_task_run)) == EXPECTED_COUNTS
    assert collect_rows(season.stored("events"), "origin") == {"new_production": 3}


def test_row_counts_match_stored_outputs_with_duplicates_and_nulls(season):
    start_time = "2023-05-01 18:30"
    season.land(
        stored_events=[
            event(performance_id, start_time, venue_id=2)
            for performance_id in ("5", "5", None)
        ]
        + [event("6", start_time), event("6", start_time, None), event("7", None)],
        stored_casts=[
            cast(performance_id, "Cy", venue_id=venue_id)
            for performance_id in ("5", "5", None)
            for venue_id in (1, 9, None)
        ],
        seen_times=[
            make_visit(viewer_id, "2023-05-01 19:30") | {"venue_id": 2}
            for viewer_id in (1, 1, None)
        ]
        + [make_visit(1, "2023-05-01 19:30"), make_visit(1, None)],
    )
    counts = season.run(events_task.events_task_run).collect()

    stored_outputs = {
        "snapshot_rows": season.spark.read.json(str(season.store / "events_snapshot")),
        "event_rows": season.stored("events"),
        "cast_rows": season.stored("casts"),
        "seen_event_rows": season.stored("seen_events"),
        "seen_cast_rows": season.stored("seen_casts"),
    }
    for count_column, output_df in stored_outputs.items():
        stored_counts = collect_rows(output_df, "venue_id")
        assert {row.venue_id: row[count_column] for row in counts} == {
            1: stored_counts[1],
            2: stored_counts[2],
        }
    assert {row.venue_id: row.seen_cast_rows for row in counts} == {1: 6, 2: 12}


def test_avoids_redundant_scans_of_seen_casts_and_production_keys(season):
    size = 100
    season.land(
        stored_casts=[cast("5", f"Artist {i}") for i in range(size)],
        seen_times=[make_visit(i, "2024-01-10 19:30") for i in range(size)],
        stored_productions=[
            production("Old", 11, "2020-01-01", "19:30:00", i)
            for i in range(size * size)
        ],
    )
    with stages_run(season.spark) as stages:
        counts = collect_rows(season.run(events_task.events_task_run))

    assert {row[-1] for row in counts} == {size * size, 0}
    # Expect one scan of the seen casts (for their snapshot) and six of productions or their keys.
    assert sum(stage.inputRecords() for stage in stages) < 7.5 * size * size


def test_dry_run_does_not_create_store(season):
    assert (
        collect_rows(season.run(events_task.events_task_run, save=False))
        == EXPECTED_COUNTS
    )
    assert not season.store.exists()


def test_dispatch_routes_valid_requests_and_rejects_invalid_ones(site):
    cases = {
        ("events", "junk"): ("run_events", None),
        ("seats", "007"): ("run_seats", "7"),
        ("seats", "soonest"): ("run_seats", "01"),
        ("seats", "soonest_2"): ("list_refused", None),
        ("seats", "[7"): ("list_refused", None),
        ("seats", "soonest_0"): ("bad_reference", None),
        ("seats", "7 "): ("bad_reference", None),
        ("seats", None): ("bad_reference", None),
        ("Seats", "7"): ("unknown_task", None),
        (None, "7"): ("unknown_task", None),
    }
    site.land(
        task_requests=[
            make_request(request_id, reference, task_name=task_name)
            for request_id, (task_name, reference) in enumerate(cases)
        ],
        store_documents=[document("soonest", {"0": "01", "1": "2"})],
    )
    dispatched_rows = collect_rows(
        site.run(task_requests_dispatch), "request_id", "outcome", "performance_id"
    )
    assert dispatched_rows == multiset(
        *[(request_id, *expected) for request_id, expected in enumerate(cases.values())]
    )

    with pytest.raises(TaskRefused) as exc_info:
        site.run(run_task, "seats", "[1, 2]")
    assert exc_info.value.reason == "list_refused"


def test_parses_status_filters(site):
    cases = {
        None: ("0, 4", False),
        "x; 4.0": ("0, 4", False),
        "-0": ("0", False),
        " 4 ,, +03,4,four": ("4, 3, 4", False),
        "-1, 0, 19, -592": (", ".join(map(str, range(2, 19))), True),
        ",".join(map(str, range(-19, 1))): ("", True),
    }
    site.land(
        task_requests=[
            make_request(request_id, None, status_filter=raw_filter)
            for request_id, raw_filter in enumerate(cases)
        ]
    )
    assert collect_rows(site.run(status_filter_parse)) == multiset(
        *[(request_id, *expected) for request_id, expected in enumerate(cases.values())]
    )


def test_job_fails_when_jvm_encoding_is_not_utf8(site):
    site.land(api_payloads=[make_cast_payload(1, ("1", "Zoë", "Lead"))])
    job_args = ["cast_payload_normalise", "--data", site.data, "--cores", "1"]
    process = subprocess.run(
        [sys.executable, "-m", "houselights", *job_args],
        cwd=Path(__file__).parents[1],
        env=os.environ | {"JAVA_TOOL_OPTIONS": "-Dfile.encoding=US-ASCII"},
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert process.returncode != 0
    assert "-Dfile.encoding=UTF-8" in process.stderr


def test_cli_runs_jobs_and_reports_invalid_arguments(season, monkeypatch, capsys):
    monkeypatch.setattr(
        "houselights.__main__.build_session", lambda _cores: season.spark
    )
    path_args = ["--data", str(season.data), "--store", str(season.store)]

    main(["soonest_ids_from_pages", *path_args, "--as-of", "2024-11-01T12:00+01:00"])
    assert capsys.readouterr().out.count("tickets.example") == 2

    main(["events_normalise", *path_args, "--output", str(season.store / "result")])
    assert collect_rows(season.stored("result"), "title") == {"Tides": 3}

    with pytest.raises(SystemExit):
        main(["seats", *path_args, "--performance", "next"])
    assert "bad_reference" in capsys.readouterr().err

    with pytest.raises(SystemExit):
        main(["zone_catalog", *path_args, "--strict"])
    assert "zone_catalog takes no strict" in capsys.readouterr().err
