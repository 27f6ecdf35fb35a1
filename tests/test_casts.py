"""Test cast ingestion from payloads and pages, and viewing history. All names are fictional."""

import pytest
from pyspark.errors import PySparkRuntimeError

from houselights.domain import EVENT_URL
from houselights.plans.casts import seen
from houselights.plans.casts.announced import (
    ROLE_COLUMNS,
    cast_changes,
    cast_payload_normalise,
)
from houselights.plans.casts.historic import cast_list_links, historic_casts_scrape
from houselights.plans.casts.sheets import (
    cast_sheet_with_full_history,
    cast_sheet_with_seen_notes,
)
from houselights.plans.casts.upkeep import (
    cast_coverage,
    casts_backfill,
    missing_casts_register,
    past_casts_append,
)
from tests.support import (
    make_cast_payload,
    multiset,
    cast,
    document,
    event,
    index,
    make_cast_list_url,
    page,
    payload,
    make_request,
    collect_rows,
    section,
    make_visit,
)

PAST_TIMESTAMP = "2024-01-10 19:30"


def test_replacements_inherit_roles_of_replaced_artists(site):
    members = [
        *[(None, " Ada\xa0", "Lead")] * 2,
        ("2-replaced", " Bo ", "DOCTOGrey"),
        ("2-replacement", "Cy", "R DOCTOR Grey"),
        ("3-replacement", "Di", "R DOCTOGrey"),
        ("4-replaced", "Ed", "DOCTOR Grey"),
        ("5-replaced", "Flo", None),
        ("5-replacement", "Gus", None),
        ("6-replacement", "Spare", "R Nobody"),
    ]
    withdrawn_payload = payload(
        "cast", {"data": [], "included": [{"type": "accountCast"}]}, 1, performance_id=2
    )
    site.land(
        api_payloads=[
            make_cast_payload(1, *members),
            make_cast_payload(2, *members),
            withdrawn_payload,
            make_cast_payload(None, *members),
        ]
    )

    assert collect_rows(site.run(cast_payload_normalise), *ROLE_COLUMNS) == multiset(
        *[("Lead", "Ada", False, None)] * 2,
        ("DOCTOGrey", "Cy", True, "Bo"),
        ("DOCTOGrey", "Di", True, "Bo"),
        ("DOCTOR Grey", None, True, "Ed"),
        (None, "Gus", True, "Flo"),
    )


def test_cast_changes_compares_first_and_last_non_empty_casts(site):
    ada = ("1", "Ada", None)
    bo = ("2", "Bo", "Lead")
    cy = ("3", "Cy", "Lead")
    site.land(
        api_payloads=[
            make_cast_payload(1, ada, cy, fetched=2),
            make_cast_payload(1, ("4", "Between", "Lead"), fetched=1),
            make_cast_payload(1, ada, bo),
            payload("cast", None, 3, performance_id=1),
            make_cast_payload(2, ("1", None, "Lead")),
            make_cast_payload(2, ada, fetched=1),
        ]
    )
    assert collect_rows(site.run(cast_changes)) == multiset(
        (1, "Lead", "Bo", "left"), (1, "Lead", "Cy", "joined")
    )


def test_links_are_extracted_only_from_unordered_lists(site):
    html = f"""
        <a href="{make_cast_list_url(1)}">Featured</a><ol><li><a href="{make_cast_list_url(2)}"></a></ol>
        <ul><li><ul><li><A HREF='{make_cast_list_url(3)}?a=1&amp;b=2'><b>Cast</b></A></ul><a name="top"></a>
        <!-- <a href="{make_cast_list_url(4)}"></a> --><a href="{make_cast_list_url('05')}"></a><a href="{make_cast_list_url('05')}"></a>
        <a href="{EVENT_URL}tides/cast-list/6"></a><a href="{make_cast_list_url('7/cast-list/7')}"></a>
        <a href="/archive/cast-list/8"></a></ul><a href="{make_cast_list_url(9)}"></a>"""
    site.land(
        site_pages=[
            page("cast_index", "a", html, 1),
            page("cast_index", "a", index(10)),
            page("cast_index", "b", None),
        ]
    )

    assert collect_rows(
        site.run(cast_list_links), "season_id", "slug", "performance_id"
    ) == multiset(
        ("72", "tides", "3?a=1&b=2"), ("72", "tides", "05"), *[(None, None, None)] * 2
    )


def test_roles_and_names_are_paired_within_sections(site):
    html = f"""
        <div class="cast-role">Heading</div><div class="cast-name">Outside</div>
        <div class='wide cast-section'>
            <div><div class="cast-role bold"> Fates &amp; Furies</div></div>
            <span class="cast-name">Look-alike</span>
            <div class="cast-name"><a>Ada</a>, Bo, and Cy and </div>
            <div class="cast-role">Without a name</div></div>
        {section("Lead", "Di replaces Ed ")}{section("", "Flo replaces Gus replaces Hal")}"""
    index_pages = [page("cast_index", url, index(1, 2)) for url in "ab"]
    site.land(
        site_pages=[
            *index_pages,
            page("cast_list", make_cast_list_url(1), html),
            page("cast_list", make_cast_list_url(3), html),
        ]
    )

    assert collect_rows(site.run(historic_casts_scrape), *ROLE_COLUMNS) == multiset(
        *[(" Fates & Furies", name, False, None) for name in ("Ada", "Bo,", "Cy", "")],
        ("Lead", "Di", True, "Ed "),
        ("", "Flo replaces Gus replaces Hal", False, None),
    )


def test_large_cast_list_is_parsed_without_truncation(site):
    entries = [(f"Role {i}", f"Artist {i}") for i in range(10_000)]
    html = "".join(section(*entry) for entry in entries)
    site.land(
        site_pages=[
            page("cast_index", "a", index(1)),
            page("cast_list", make_cast_list_url(1), html),
        ]
    )
    assert collect_rows(
        site.run(historic_casts_scrape), "role_name", "artist_name"
    ) == multiset(*entries)


def test_backfill_prefers_pages_and_reuses_sources_until_refreshed(site):
    site.land(
        site_pages=[
            page("cast_index", "a", index(1, 9)),
            *[
                page("cast_list", make_cast_list_url(perf_id), section("Lead", "Ada"))
                for perf_id in (1, 9)
            ],
        ],
        api_payloads=[
            make_cast_payload(perf_id, ("1", "Bo", "Lead"))
            for perf_id in (1, 2, 3, 4, 5)
        ],
        stored_events=[
            *[event(perf_id, PAST_TIMESTAMP) for perf_id in ("1", "2", "03", "6")],
            event("2", PAST_TIMESTAMP, None),
            event("4", PAST_TIMESTAMP, "Friends Rehearsals"),
            event("5", "2024-10-22 12:00"),
        ],
        stored_casts=[cast("6", "Forgotten")],
    )
    columns = "performance_id", "artist_name", "origin", "season_id"
    expected = multiset(
        ("1", "Ada", "page", "72"),
        ("9", "Ada", "page", "72"),
        ("2", "Bo", "payload", None),
    )
    assert collect_rows(site.run(casts_backfill), *columns) == expected

    site.land(api_payloads=[make_cast_payload(6, ("1", "Cy", "Lead"))])
    assert collect_rows(site.run(casts_backfill), *columns) == expected
    assert collect_rows(site.run(missing_casts_register), "performance_id") == multiset(
        "03"
    )
    assert collect_rows(
        site.run(cast_coverage), "cast_count", "known_missing_count", "waiting_count"
    ) == multiset((2, 1, 1))
    assert collect_rows(
        site.run(casts_backfill, refresh=True), *columns
    ) == expected + multiset(("6", "Cy", "payload", None))


def test_past_casts_are_appended_only_once(site):
    site.land(
        stored_events=[
            event(perf_id, PAST_TIMESTAMP)
            for perf_id in ("1", "2", "2", "3", "900000", None)
        ],
        stored_casts=[cast("1", " Ada\n")] * 2,
        store_documents=[document("missing_casts", ["3", None])],
        api_payloads=[
            make_cast_payload(perf_id, ("1", "Bo", "Lead")) for perf_id in (1, 2, 3)
        ],
    )
    columns = "performance_id", "artist_name", "is_new"
    assert collect_rows(site.run(past_casts_append), *columns) == multiset(
        *[("1", "Ada", False)] * 2, ("2", "Bo", True)
    )
    files_before = site.files("casts")

    site.land(api_payloads=[make_cast_payload(900_000, ("1", "Cy", "Lead"))])
    assert collect_rows(site.run(past_casts_append), *columns) == multiset(
        *[("1", "Ada", False)] * 2, ("2", "Bo", False), ("900000", "Cy", True)
    )
    assert files_before < site.files("casts")


def test_seen_events_select_max_id_per_minute_before_filtering_rehearsals(site):
    site.land(
        stored_events=[
            event("10", "2024-07-01 18:30"),
            event("9", "2024-07-01 18:30:59", "Embers"),
            event("9", "2024-07-01 18:30:59", "Embers II"),
            event("1", PAST_TIMESTAMP),
            event("2", PAST_TIMESTAMP, "Friends Rehearsals"),
        ],
        seen_times=[
            *[make_visit(1, "2024-07-01 19:30")] * 2,
            make_visit(2, PAST_TIMESTAMP),
            make_visit(3, "2024-07-01 19:30 "),
            make_visit(4, None),
        ],
    )
    assert collect_rows(
        site.run(seen.seen_events_refresh), "viewer_id", "title"
    ) == multiset((1, "Embers"), (1, "Embers II"))


@pytest.fixture
def regular(site):
    """A site with one viewer who saw the same cast in four consecutive months."""
    start_times = {
        "1": "2023-11-10 19:30",
        "2": "2023-12-10 19:30",
        "3": PAST_TIMESTAMP,
        "4": "2024-02-10 19:30",
    }
    members = [
        ("Ada", "Second Keeper of the Gate"),
        ("Bo", None),
        ("House Chorus", "Chorus"),
    ]
    return site.land(
        stored_events=[event(*performance) for performance in start_times.items()],
        seen_times=[make_visit(1, start) for start in start_times.values()],
        stored_casts=[
            cast(perf_id, *member) for perf_id in start_times for member in members
        ],
    )


def test_cast_sheet_flags_seen_artists_and_skips_consecutive_months_in_notes(regular):
    names = ["Ada", "Bo", "Cy", "House Chorus", None]
    regular.land(
        api_payloads=[make_cast_payload(7, *[("1", name, "Lead") for name in names])],
        task_requests=[
            make_request(1, "7", viewer_id=1),
            make_request(2, "7", viewer_id=1),
            make_request(3, "7"),
            make_request(4, "07", viewer_id=2),
        ],
    )
    expected_note = "Tides (Second Keeper of the...) (2024/02)\nTides (Second Keeper of the...) (2023/12)"
    sheet_df = regular.run(cast_sheet_with_seen_notes)
    assert collect_rows(sheet_df, "artist_name", "is_seen", "seen_note") == multiset(
        ("Ada", True, expected_note),
        ("Bo", True, None),
        *[(name, False, None) for name in names[2:]],
    )


def test_full_history_includes_name_variants_and_archived_visits(site):
    canonical_name = "Zoë Marlowe"
    archive = {
        "name": {"0": " ZOE  MARLOWE", "1": "Cy", "2": "House Chorus"},
        "role": {"0": "Page", "1": "Undated", "2": "Chorus"},
        "title": {"0": "Embers", "1": "Embers", "2": "Embers"},
        "timestamp": {"0": 1_600_000_000_000, "2": 1_600_000_000_000},
    }
    members = [
        ("1", name, "Lead")
        for name in (canonical_name, canonical_name.upper(), "Cy", "House Chorus")
    ]
    site.land(
        stored_events=[event("1", PAST_TIMESTAMP)],
        seen_times=[make_visit(1, PAST_TIMESTAMP)],
        stored_casts=[
            cast("1", "Zoë Marlow"),
            cast("2", canonical_name),
            cast("3", canonical_name),
        ],
        store_documents=[
            document(f"seen_casts/{key}", {"data": archive}) for key in (1, "x")
        ],
        api_payloads=[make_cast_payload(7, *members)],
        task_requests=[make_request(1, "7", viewer_id=1)],
    )

    assert collect_rows(site.run(cast_sheet_with_seen_notes), "is_seen") == {False: 4}
    assert collect_rows(
        site.run(cast_sheet_with_full_history), "artist_name", "seen_note"
    ) == multiset(
        (canonical_name, "Tides (Lead) (2024/01)\nEmbers (Page) (2020/09)"),
        ("Cy", None),
        ("House Chorus", None),
    )


def test_seen_without_cast_counts_distinct_viewers(regular):
    first_start = "2024-03-01 19:30"
    second_start = "2024-03-02 19:30"
    regular.land(
        stored_events=[
            event("01", first_start),
            event("01", first_start, "Retitled"),
            event("6", second_start),
        ],
        seen_times=[
            make_visit(1, first_start),
            make_visit(1, first_start),
            make_visit(2, first_start),
            make_visit(2, second_start),
        ],
        store_documents=[document("missing_casts", ["6"])],
    )
    missing_casts_df = regular.run(seen.seen_without_cast)
    assert collect_rows(
        missing_casts_df, "performance_id", "viewer_count", "is_known_missing"
    ) == multiset(("01", 2, False), ("6", 1, True))


def test_seen_casts_refresh_succeeds_when_snapshot_write_fails(
    regular, monkeypatch, caplog
):
    def raise_write_error(*_args):
        raise PySparkRuntimeError("no space left")

    monkeypatch.setattr(seen, "write_snapshot", raise_write_error)
    assert (
        regular.run(seen.seen_casts_refresh).count()
        == regular.stored("seen_casts").count()
        == 12
    )
    assert "snapshot could not be written" in caplog.text
