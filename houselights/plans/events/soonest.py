"""List the events of the next day and week, and each venue's soonest performances."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    lit,
    regexp_extract,
    when,
)

from houselights.domain import LATE_ARRIVAL_GRACE_PERIOD
from houselights.functions.text import DIGITS
from houselights.functions.times import instant, to_local
from houselights.operators.joins import join_lookup
from houselights.operators.keyed import first_per_key, top_n_per_key
from houselights.plans.events.activities import read_activities
from houselights.plans.events.calendar import read_latest_calendar_events
from houselights.plans.events.selection import (
    read_current_events,
    is_public_performance,
    on_main_stage,
    starts_after,
)
from houselights.session import materialise
from houselights.sources.workspace import Workspace

HORIZONS = {"day": timedelta(days=1), "week": timedelta(days=7)}
LIST_LENGTH = 10

# Minimum lead time for a performance to be worth booking.
BOOKING_LEAD = timedelta(hours=1)


def _top_n_per_venue(df: DataFrame, order_by: list[str], limit: int) -> DataFrame:
    """Return the first `limit` rows per venue, with a zero-based ``position_no``."""
    ranked = top_n_per_key(df, ["venue_id"], order_by, limit, "place")
    return ranked.withColumn("position_no", col("place") - 1).drop("place")


def get_upcoming_events(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row per event and ``horizon`` that contains its start time."""
    cutoff = as_of - LATE_ARRIVAL_GRACE_PERIOD
    horizon_labels = [
        when(~starts_after(cutoff + span), name) for name, span in HORIZONS.items()
    ]
    upcoming = events.where(
        starts_after(cutoff) & ~starts_after(cutoff + max(HORIZONS.values()))
    )
    return upcoming.select(
        explode(array_compact(array(*horizon_labels))).alias("horizon"),
        "venue_id",
        "performance_id",
        "title",
        "location_name",
        "starts_utc",
        to_local("starts_utc").alias("starts_local"),
    )


def get_soonest_performances(
    events: DataFrame, as_of: datetime, limit: int = LIST_LENGTH
) -> DataFrame:
    """Return each venue's next public performances, with their earliest upcoming start times."""
    upcoming = events.where(
        is_public_performance() & starts_after(as_of - LATE_ARRIVAL_GRACE_PERIOD)
    )
    earliest_starts = upcoming.groupBy("venue_id", "performance_id").agg(
        F.min("starts_utc").alias("starts_utc")
    )
    return _top_n_per_venue(
        earliest_starts, ["starts_utc", "performance_id"], limit
    ).select("venue_id", "position_no", "performance_id", "starts_utc")


def get_soonest_page_urls(
    calendar: DataFrame, as_of: datetime, limit: int = LIST_LENGTH
) -> DataFrame:
    """Return the page URLs of each venue's next main-stage events, including rehearsals."""
    upcoming = calendar.where(
        on_main_stage()
        & (col("starts_utc") >= instant(as_of - LATE_ARRIVAL_GRACE_PERIOD))
    )
    ranked = _top_n_per_venue(upcoming, ["starts_utc", "event_url"], limit)
    return ranked.select("venue_id", "position_no", "event_url")


def with_next_bookable(
    pages: DataFrame, activities: DataFrame, as_of: datetime
) -> DataFrame:
    """Add the ``performance_id`` of the first bookable activity for each ``event_url``."""
    bookable = activities.where(col("starts_utc") >= instant(as_of + BOOKING_LEAD))
    first_bookable = first_per_key(bookable, ["page_url"], ["position_no"])
    ids = first_bookable.selectExpr("page_url AS event_url", "performance_id")
    return join_lookup(pages, ids, ["event_url"], "left")


def _build_lists_from_pages(
    work: Workspace, payloads: DataFrame | None = None
) -> DataFrame:
    pages = materialise(
        get_soonest_page_urls(read_latest_calendar_events(work, payloads), work.as_of)
    )
    return with_next_bookable(
        pages, read_activities(work, pages.select("event_url")), work.as_of
    )


def parse_soonest_count() -> Column:
    """Parse the requested count from ``soonest`` or ``soonest_<n>``; null for other references."""
    count = regexp_extract("performance_ref", rf"\Asoonest_({DIGITS})\z", 1).try_cast(
        "bigint"
    )
    return when(col("performance_ref") == "soonest", 1).when(count > 0, count)


def build_soonest_lists(work: Workspace, requests: DataFrame) -> DataFrame:
    """Build the soonest-performance lists needed to resolve `requests`, with their ``origin``.

    Calendars and pages are only read for requested venues that have no stored list.
    """
    lists = work.soonest.read().withColumn("origin", lit("stored"))
    requested_venues = (
        requests.where(parse_soonest_count().isNotNull()).select("venue_id").distinct()
    )
    missing_venues = materialise(requested_venues.join(lists, "venue_id", "left_anti"))
    if not missing_venues.isEmpty():
        payloads = join_lookup(
            work.landed("api_payloads"), missing_venues, ["venue_id"], "left_semi"
        )
        fallback_lists = _build_lists_from_pages(work, payloads).dropna(
            subset="performance_id"
        )
        renumbered = _top_n_per_venue(
            fallback_lists, ["position_no"], LIST_LENGTH
        ).drop("event_url")
        lists = lists.unionByName(renumbered.withColumn("origin", lit("pages")))
    return lists


def resolve_soonest(work: Workspace, requests: DataFrame) -> DataFrame:
    """Resolve each ``soonest`` or ``soonest_<n>`` request to performance ids."""
    soonest_requests = requests.withColumn("wanted", parse_soonest_count()).dropna(
        subset="wanted"
    )
    lists = build_soonest_lists(work, requests)
    # Many requests share a venue and count, so resolve each distinct pair only once.
    candidates = (
        soonest_requests.select("venue_id", "wanted").distinct().join(lists, "venue_id")
    )
    return soonest_requests.join(
        candidates.where("position_no < wanted"), ["venue_id", "wanted"]
    ).select("request_id", "position_no", "performance_id", "origin")


def upcoming_day_and_week(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """List the stored events in the next 24 hours and in the next 168 hours."""
    work = Workspace(spark, data_dir, **settings)
    return get_upcoming_events(
        read_current_events(work, max(HORIZONS.values())), work.as_of
    )


def soonest_performances_store(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Store each venue's next ten public performances, for requests without a performance id."""
    work = Workspace(spark, data_dir, **settings)
    soonest = materialise(
        get_soonest_performances(read_current_events(work), work.as_of)
    )
    work.soonest.rewrite(soonest)
    return soonest


def soonest_ids_from_pages(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Find each venue's soonest bookable performances from its calendar and production pages."""
    return _build_lists_from_pages(Workspace(spark, data_dir, **settings))


def soonest_ids_resolve(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Resolve the landed requests for the soonest performances, from stored lists if possible."""
    work = Workspace(spark, data_dir, **settings)
    return resolve_soonest(work, work.landed("task_requests"))
