"""Tests for calendars, productions and the events table, using synthetic edge-case rows."""

from datetime import date

import pytest

from houselights.operators.schema import SchemaError
from houselights.plans.events.activities import production_activities
from houselights.plans.events.calendar import events_normalise, listing_changes
from houselights.plans.events.lookups import (
    performance_info_lookup,
    performance_prev_next,
)
from houselights.plans.events.merge import events_store_merge
from houselights.plans.events.productions import productions_refresh
from houselights.plans.events.snapshots import (
    events_snapshot_or_source,
    events_snapshot_publish,
)
from houselights.plans.events.soonest import soonest_ids_resolve, upcoming_day_and_week
from houselights.plans.events.timeline import events_timeline, title_colours_persist
from houselights.plans.events.upkeep import (
    events_partition_writes,
    events_store_dedupe,
    store_reconciliation,
)
from houselights.plans.events.views import (
    events_external_view,
    events_filtered_scan,
    events_schema_enforce,
    production_partition_keys,
)
from houselights.sources.production_paths import read_partition_keys
from tests.support import (
    PipelineHarness,
    at,
    multiset,
    calendar,
    document,
    event,
    make_calendar_entry,
    to_epoch_nanos,
    page,
    payload,
    production,
    make_production_page,
    make_request,
    collect_rows,
    stages_run,
    make_state_script,
)

FIRST, SECOND, THIRD = (f"2024-11-0{day}T19:30:00Z" for day in (1, 2, 3))
EDGE_CASE_NAMES = [
    "a/b=c+d%20:e_f",
    " Café 🎭\xa0",
    "0123",
    "__HIVE_DEFAULT_PARTITION__",
    'a"b\n*',
]


def test_normalises_latest_valid_calendar_and_reports_malformed_payloads(site):
    malformed_payload = payload("events", '{"data": [], "included": [', fetched=2)
    latest_calendar = calendar(
        make_calendar_entry(
            "10", "Tides", FIRST, "2024-11-31T19:30:00Z", locations=("1", "2", "8", "9")
        ),
        make_calendar_entry("010", "Tides again", "2024-11-01T20:30:00+01:00"),
        make_calendar_entry("11", "Nowhere", FIRST, locations=(), isCancelled="true"),
        make_calendar_entry("12", "Cancelled", FIRST, isCancelled=True),
        make_calendar_entry("tour-12", "Tour", FIRST),
        make_calendar_entry(13, "Numeric id", FIRST),
        make_calendar_entry("14", "No dates", performances=None),
        "no entry",
        fetched=1,
    )
    site.land(
        api_payloads=[
            latest_calendar,
            malformed_payload,
            calendar(make_calendar_entry("9", "Old", FIRST)),
        ]
    )

    assert collect_rows(
        site.run(events_normalise), "production_id", "title", "location_name"
    ) == multiset(
        (10, "Tides", "Main Stage"),
        (10, "Tides", "Studio"),
        (10, "Tides", None),
        (11, "Nowhere", None),
    )
    report_df = site.stored("reports/unreadable_events_payloads")
    assert collect_rows(report_df, "payload_id", "verdict") == multiset(
        (malformed_payload["payload_id"], "not_json")
    )


def test_listing_changes_follow_fetch_order(site):
    site.land(
        api_payloads=[
            calendar(
                make_calendar_entry("10", "Tides", FIRST, SECOND),
                fetched=0,
                payload_id=9,
            ),
            calendar(
                make_calendar_entry("10", None, FIRST, THIRD), fetched=30, payload_id=2
            ),
            payload("events", "", fetched=40, payload_id=3),
            calendar(fetched=80, payload_id=4),
        ]
    )
    changes_df = site.run(listing_changes)
    assert collect_rows(
        changes_df, "payload_id", "day(starts_utc)", "change_kind", "old_title"
    ) == multiset(
        (2, 1, "retitled", "Tides"),
        (2, 2, "removed", "Tides"),
        (2, 3, "added", None),
        (4, 1, "removed", None),
        (4, 3, "removed", None),
    )


def test_activities_use_first_state_script_of_latest_page(site):
    state_script = make_state_script(
        (10, FIRST),
        ("10", FIRST),
        ("09", "2024-11-01T20:30:00+01:00"),
        (None, FIRST),
        (7, "soon"),
    )
    site.land(
        site_pages=[
            page("production", "a", state_script + make_state_script((99, FIRST))),
            page("production", "b", state_script),
            page("production", "b", state_script[:60], fetched=1),
            page("production", "c", make_state_script()),
        ]
    )
    assert collect_rows(
        site.run(production_activities), "page_url", "performance_id", "position_no"
    ) == multiset(("a", "09", 1), ("a", "10", 2))
    assert collect_rows(
        site.stored("reports/pages_without_state"), "page_url"
    ) == multiset("b")


def test_partition_keys_are_parsed_only_from_valid_paths(site):
    valid_row = production(
        "a%2Fb+c=d 100%", "007", "2024-11-01", "19:30:00.000000", "0123"
    )
    temp_file_row = valid_row | {"file_path": "_temporary/" + valid_row["file_path"]}
    malformed_row = production("", 8, "2024-02-30", "evening", "")
    site.land(
        stored_productions=[
            valid_row,
            valid_row,
            temp_file_row,
            malformed_row,
            production("x", "tour", "", "", 1),
        ]
    )

    assert collect_rows(
        site.run(production_partition_keys).drop("venue_id", "file_path")
    ) == multiset(
        (
            "a/b+c=d 100%",
            7,
            date(2024, 11, 1),
            "19:30:00",
            "0123",
            "7-2024-11-01-19:30:00",
        ),
        ("", 8, None, None, "", None),
    )


def test_partition_keys_are_read_from_directories_without_opening_files(
    spark, tmp_path
):
    valid_path = production(
        "A%2FB = C+100%", 10, "2024-11-01", "19:30:00.000000", "007"
    )["file_path"]
    for path in (valid_path, "title=Tides/0.parquet"):
        (tmp_path / path).parent.mkdir(parents=True)
        (tmp_path / path).write_text("not Parquet")

    keys_df = read_partition_keys(spark, str(tmp_path))
    assert collect_rows(
        keys_df, "file_path", "title", "local_time", "performance_id"
    ) == multiset((valid_path, "A/B = C+100%", "19:30:00", "007"))


def test_productions_refresh_is_idempotent(site):
    site.land(
        api_payloads=[calendar(make_calendar_entry("10", "Tides", FIRST, SECOND))],
        site_pages=[make_production_page(10, (1, FIRST), (2, SECOND), (3, THIRD))],
        stored_productions=[
            production("Tides", 10, "2024-11-01", "19:30:00", 1),
            production("Old", 9, "", "", 9, slug="old"),
        ],
    )
    assert collect_rows(
        site.run(productions_refresh), "performance_id", "change_kind"
    ) == multiset(
        ("1", "replaced"), ("2", "inserted"), ("3", "inserted"), ("9", "kept")
    )
    files_before = site.files("productions")

    assert collect_rows(site.run(productions_refresh), "change_kind") == {"kept": 4}
    assert collect_rows(site.stored("productions"), "slug") == {"p10": 3, "old": 1}
    assert site.files("productions") == files_before


def test_merge_replaces_only_rows_matching_upserted_events(site):
    site.land(
        api_payloads=[
            calendar(
                make_calendar_entry("10", "Tides", FIRST, SECOND),
                make_calendar_entry("11", "Embers", THIRD),
            )
        ],
        stored_productions=[
            production("Tides", 10, f"2024-11-0{day}", "19:30:00", day)
            for day in (1, 2)
        ],
        stored_events=[
            *[event("1", "2024-11-01 19:30")] * 2,
            event(None, "2024-11-02 19:30:00.4"),
            event(None, "2024-11-02 19:30", title="Tides\xa0"),
            event("8", None, venue_id=2),
        ],
    )
    expected = multiset(
        *[("1", "Tides", "stored")] * 2,
        ("2", "Tides", "unseen"),
        (None, "Tides\xa0", "stored"),
        (None, "Embers", "new_production"),
        ("8", "Tides", "stored"),
    )
    assert (
        collect_rows(site.run(events_store_merge), "performance_id", "title", "origin")
        == expected
    )
    undated_files = site.files("events") - site.files("events/quarter=2024-10-01")

    assert (
        collect_rows(site.run(events_store_merge), "performance_id", "title", "origin")
        == expected
    )
    assert undated_files and undated_files < site.files("events")
    upserted_df = site.stored("events").where("origin = 'unseen'")
    assert collect_rows(
        upserted_df, "tag_links.data[0].id", "date_text", "time_text"
    ) == multiset(("opera", "2024-11-02", "19:30:00.000000"))


def test_merge_does_not_rewrite_past_quarter_partitions(site):
    site.land(
        stored_events=[event("1", "2024-09-30 22:30"), event("2", "2024-09-30 23:30")]
    )
    site.work.events.create()
    files_before = site.files("events")

    site.land(api_payloads=[calendar(make_calendar_entry("11", "Embers", FIRST))])
    assert collect_rows(site.run(events_store_merge), "performance_id") == multiset(
        "1", "2", None
    )
    unchanged_files = files_before & site.files("events")
    assert [file.parents[1].name for file in unchanged_files] == ["quarter=2024-07-01"]


def test_published_snapshot_preserves_strings_and_takes_precedence(site):
    titles = [*EDGE_CASE_NAMES, "", None]
    site.land(
        stored_events=[
            event("007", "2024-07-01 23:30:00.123999", title) for title in titles
        ],
        store_documents=[
            *[
                document(
                    "events_snapshot",
                    {"data": {"title": {"0": "Landed"}}},
                    venue_id=venue,
                )
                for venue in (1, 2)
            ],
            document("events_snapshot", {"data": {"title": {}}}, venue_id=3),
        ],
        api_payloads=[
            calendar(make_calendar_entry("10", "Fresh", FIRST), venue_id=venue)
            for venue in (1, 2, 3)
        ],
    )
    published_rows = collect_rows(
        site.run(events_snapshot_publish),
        "title",
        "performance_id",
        "local_date",
        "starts_utc",
    )
    assert published_rows == multiset(
        *[
            (title, "007", date(2024, 7, 2), at("2024-07-01 23:30:00.123"))
            for title in titles
        ]
    )

    assert collect_rows(
        site.run(events_snapshot_or_source), "venue_id", "title", "origin"
    ) == multiset(
        *[(1, title, "snapshot") for title in titles],
        (2, "Landed", "snapshot"),
        (3, "Fresh", "payload"),
    )


def test_location_names_round_trip_through_partition_paths(site):
    names = [*EDGE_CASE_NAMES, "é" * 20, "é" * 300, "é" * 301]
    site.land(
        stored_events=[
            event("1", None, location_name=name) for name in [*names, "", None]
        ]
    )
    assert collect_rows(site.run(events_external_view), "location_name") == multiset(
        *names, None, None
    )
    assert collect_rows(site.run(events_partition_writes), "location_name") == multiset(
        *names
    )
    assert len({file.parent for file in site.files("events_archive")}) == len(names)


def test_archive_counts_handle_duplicates_and_nulls(site):
    early = "2024-01-01 19:30"
    late = "2024-11-01 19:30"
    performances = [("1", early), ("1", early), ("1", late), ("2", None), (None, late)]
    locations = ["Main Stage", "Studio", "", None]
    events = [
        event(*performance, location_name=location)
        for performance in performances
        for location in locations
    ]
    events += [event(None, early, venue_id=2), event("3", late, venue_id=None)]
    assert collect_rows(
        site.land(stored_events=events).run(events_partition_writes)
    ) == multiset(
        (1, "Main Stage", 4, 2),
        (1, "Studio", 5, 2),
        (2, "Main Stage", 1, 0),
        (None, "Main Stage", 1, 1),
    )


def test_archive_read_task_count_scales_with_data_size(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "4m")
    session.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    site = PipelineHarness(session, tmp_path)
    site.land(stored_events=[event(None, None, venue_id=venue) for venue in range(20)])

    def count_read_tasks():
        counts_df = site.run(events_partition_writes)
        with stages_run(session) as stages:
            assert collect_rows(counts_df, "row_count") == {1: 20}
        return sum(stage.numTasks() for stage in stages if stage.inputRecords())

    assert count_read_tasks() == spark.sparkContext.defaultParallelism
    monkeypatch.setattr("houselights.plans.events.upkeep._READ_TASK_BYTES", 1024)
    assert count_read_tasks() == 20


def test_missing_events_table_returns_empty_or_raises(site):
    assert site.run(events_filtered_scan).isEmpty()
    with pytest.raises(FileNotFoundError):
        site.run(events_filtered_scan, allow_missing=False)


def test_strict_schema_enforcement_writes_report_before_raising(site):
    site.land(
        stored_events=[event("1", None, date_text="86400000", time_text="evening")]
    )
    with pytest.raises(SchemaError, match="time"):
        site.run(events_schema_enforce, strict=True)
    assert collect_rows(
        site.stored("reports/event_schema_failures").where("failures > 0")
    ) == multiset(("time", 1))


def test_dedupe_keeps_whole_rows_and_quarantines_undated_rows_once(site):
    start = "2024-11-01 19:30"
    jittered_event = event("10", start, "B", slug="kept") | {
        "timestamp_ns": to_epoch_nanos(start) - 500
    }
    site.land(
        stored_events=[
            event("9", start, "A"),
            event(None, start),
            jittered_event,
            event("3", None),
        ]
    )

    assert collect_rows(
        site.run(events_store_dedupe), "performance_id", "title", "copies"
    ) == multiset(("10", "B", 3))
    assert collect_rows(site.run(events_store_dedupe), "copies") == multiset(1)
    assert collect_rows(site.stored("events"), "slug") == multiset("kept")
    assert collect_rows(
        site.stored("events_without_start"), "performance_id"
    ) == multiset("3")


def test_reconciles_events_with_productions(site):
    start = "2024-07-01 18:30:00.9"
    site.land(
        stored_events=[
            event("1", start),
            event("2", start),
            event("2", None),
            event("03", start),
            event(None, start),
        ],
        stored_productions=[
            *[
                production("Tides", 10, "2024-07-01", "19:30:00", performance_id)
                for performance_id in (1, 2, 3)
            ],
            production("Tides", 10, "junk", "junk", 2),
        ],
    )
    assert collect_rows(site.run(store_reconciliation).drop("venue_id")) == multiset(
        ("1", 1, 1, "agree"),
        ("2", 2, 2, "differ"),
        ("03", 1, 0, "events_only"),
        ("3", 0, 1, "productions_only"),
    )


def test_horizons_are_start_exclusive_and_end_inclusive(site):
    boundaries = {
        "anchor": "2024-10-24 11:00",
        "day": "2024-10-25 11:00",
        "week": "2024-10-31 11:00",
    }
    site.land(
        stored_events=[
            event(f"{boundary}+{offset_ns}", None)
            | {"timestamp_ns": to_epoch_nanos(timestamp) + offset_ns}
            for boundary, timestamp in boundaries.items()
            for offset_ns in (499, 500)
        ]
    )
    assert collect_rows(
        site.run(upcoming_day_and_week), "horizon", "performance_id"
    ) == multiset(
        *[("day", name) for name in ("anchor+500", "day+499")],
        *[("week", name) for name in ("anchor+500", "day+499", "day+500", "week+499")],
    )


def test_timeline_bars_at_midnight_and_dst_transition(site):
    site.land(
        stored_events=[
            event("long day", "2024-10-27 19:30"),
            event("midnight", "2024-10-25 23:00"),
        ]
    )
    assert collect_rows(
        site.run(events_timeline), "performance_id", "bar_start_utc", "bar_end_utc"
    ) == multiset(
        ("long day", at("2024-10-27 00:00"), at("2024-10-27 23:00")),
        ("midnight", at("2024-10-26 00:00"), at("2024-10-25 22:00")),
    )


def test_title_colours_are_preserved_reused_and_stable_across_runs(site):
    site.land(
        stored_events=[
            event("1", "2024-11-01 19:30", title)
            for title in ("Kept", "New A", "New B", "New C", None)
        ],
        store_documents=[
            document(
                "title_colours", {"Kept": "#111111", "Gone": "#222222", "New B": None}
            ),
            document("palette", ["#111111", "#222222", None, "#222222", "#333333"]),
        ],
    )
    expected = multiset(
        ("Kept", "#111111"), ("New A", "#222222"), ("New B", "#333333"), ("New C", None)
    )
    assert collect_rows(site.run(title_colours_persist), "title", "colour") == expected
    assert (
        collect_rows(site.run(title_colours_persist), "title", "kept_colour")
        == expected
    )
    assert collect_rows(site.work.title_colours.read(), "title", "colour") == expected


def test_soonest_lists_sort_by_numeric_key_and_fall_back_to_pages(site):
    site.land(
        task_requests=[
            make_request(1, "soonest_3"),
            make_request(2, "soonest_9", venue_id=2),
            make_request(3, "soonest_0"),
            make_request(4, "soonest "),
        ],
        store_documents=[
            document(
                "soonest",
                {"10": "c", "9": "b", "1": None, "x": "junk", "0": "a", "11": "d"},
            ),
            document("soonest", {}, venue_id=2),
        ],
        api_payloads=[
            calendar(
                make_calendar_entry("11", "No page", FIRST),
                make_calendar_entry("10", "Tides", SECOND, THIRD),
                venue_id=2,
            )
        ],
        site_pages=[
            make_production_page(
                10,
                (5, "2024-10-24T12:59:00Z"),
                (6, "2024-10-24T13:00:00Z"),
                (7, SECOND),
            )
        ],
    )
    assert collect_rows(site.run(soonest_ids_resolve)) == multiset(
        (1, 0, "a", "stored"),
        (1, 1, "b", "stored"),
        (1, 2, "c", "stored"),
        (2, 0, "6", "pages"),
        (2, 1, "6", "pages"),
    )


def test_prev_next_ids_exclude_self_references(site):
    performances = [
        ("1", "2024-11-01 19:30"),
        ("1", "2024-11-09 19:30"),
        ("3", "2024-11-03 12:00"),
        ("20", "2024-11-03 12:00"),
    ]
    site.land(stored_events=[event(*performance) for performance in performances])
    assert collect_rows(
        site.run(performance_prev_next), "previous_id", "performance_id", "next_id"
    ) == multiset((None, "1", "20"), ("1", "20", "3"), ("20", "3", None))


def test_performance_lookup_does_not_truncate_long_id_lists(site):
    site.land(
        task_requests=[
            make_request(1, str([*range(100, 20_000), 7, 7])),
            make_request(2, "[7,]"),
        ],
        stored_productions=[production("Tides", 10, "2024-11-03", "19:30:00", "007")],
    )
    assert collect_rows(
        site.run(performance_info_lookup), "request_id", "performance_id", "date_label"
    ) == multiset((1, "007", "Nov 3, 2024"))
