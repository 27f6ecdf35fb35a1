"""Dashboard page for one viewer and performance: heading, previous and next links, and cast."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from houselights.operators.joins import absent_from, join_lookup, present_in
from houselights.operators.keyed import first_per_key
from houselights.plans.casts.announced import read_announced_casts
from houselights.plans.casts.seen import seen_events, read_stored_seen_casts
from houselights.plans.casts.sheets import (
    build_cast_sheets,
    build_sightings,
    sightings_from_seen_casts,
)
from houselights.plans.events.lookups import link_adjacent_performances
from houselights.plans.events.snapshots import read_served_events
from houselights.plans.tasks.requests import read_seats_calls, build_single_call
from houselights.session import run_in_parallel, materialise
from houselights.sources.workspace import Workspace

_PERFORMANCE_KEY = ["performance_id"]
_TITLE_KEY = ["venue_id", "title"]
_HEADING_COLUMNS = ["title", "starts_utc", "previous_id", "next_id"]
_ROLE_COLUMNS = ["role_name", "artist_name"]


def _build_headings(work: Workspace, pages: DataFrame) -> DataFrame:
    """Return the title, start time and adjacent ids of each requested performance with an event."""
    events = materialise(
        read_served_events(work).select(*_TITLE_KEY, *_PERFORMANCE_KEY, "starts_utc")
    )
    page_events = first_per_key(
        present_in(events, pages, _PERFORMANCE_KEY),
        _PERFORMANCE_KEY,
        ["starts_utc", "title", "venue_id"],
    )
    page_events = materialise(page_events)
    links = link_adjacent_performances(
        present_in(events, page_events, _TITLE_KEY), work.as_of
    )
    linked_events = page_events.join(links, [*_TITLE_KEY, *_PERFORMANCE_KEY], "left")
    return materialise(linked_events.select(*_PERFORMANCE_KEY, *_HEADING_COLUMNS))


def _read_sightings(work: Workspace, viewers: DataFrame) -> Iterator[DataFrame]:
    """Yield stored artist sightings, falling back to visits for viewers with none stored."""
    for stored_casts in read_stored_seen_casts(work):
        viewer_casts = materialise(present_in(stored_casts, viewers, ["viewer_id"]))
        viewers = absent_from(viewers, viewer_casts, ["viewer_id"])
        yield sightings_from_seen_casts(viewer_casts)
    visits = present_in(work.landed("seen_times"), viewers, ["viewer_id"])
    yield build_sightings(seen_events(visits, work.events.read()), work.casts.read())


def serve_pages(work: Workspace, calls: DataFrame) -> DataFrame:
    """Return one row per distinct requested page, role and artist, or one if a page has no cast."""
    pages = materialise(calls.select("viewer_id", *_PERFORMANCE_KEY).distinct())
    read_only_work = work.read_only()
    headings, casts = run_in_parallel(
        work.spark,
        lambda: _build_headings(read_only_work, pages),
        lambda: read_announced_casts(read_only_work, pages),
    )
    work.report("pages_without_event", absent_from(pages, headings, _PERFORMANCE_KEY))
    roles = casts.select(
        *_PERFORMANCE_KEY, *_ROLE_COLUMNS, lit(True).alias("has_cast")
    ).distinct()
    enriched_pages = materialise(
        join_lookup(pages, headings, _PERFORMANCE_KEY)
        .transform(join_lookup, roles, _PERFORMANCE_KEY, "left")
        .fillna({"has_cast": False})
        .select(*pages.columns, *_ROLE_COLUMNS, *_HEADING_COLUMNS, "has_cast")
    )
    return build_cast_sheets(
        enriched_pages, reduce(DataFrame.unionByName, _read_sightings(work, pages))
    )


def performance_page_serve(
    spark: SparkSession,
    data_dir: str,
    performance_ref: str | None = None,
    viewer_id: int | None = None,
    venue_id: int | None = None,
    **settings,
) -> DataFrame:
    """Serve the page for every landed seats call, or one viewer's page for `performance_ref`.

    A page contains the performance's heading, the previous and next performances, and its cast,
    annotated with the artists the viewer has seen. Guests have no viewing history. Pages without
    an event are reported, and no table is modified.
    """
    work = Workspace(spark, data_dir, **settings)
    if performance_ref is None and viewer_id is None:
        return serve_pages(work, read_seats_calls(work.read_only()))
    return serve_pages(
        work, build_single_call(work.read_only(), performance_ref, venue_id, viewer_id)
    )
