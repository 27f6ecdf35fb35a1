"""Sync the productions table with the calendar to resolve each event's performance id.

The id used to book a performance appears only on the production page, not in the calendar. When the
calendar lists a date missing from the table, the page is read and all of its dates are stored.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, lit

from houselights.functions.times import local_date, local_time, to_epoch_nanos
from houselights.operators.joins import join_nulls_equal, with_presence
from houselights.operators.keyed import first_per_key
from houselights.plans.events.activities import read_activities
from houselights.plans.events.calendar import (
    EVENT_KEY,
    build_calendar_events,
    read_latest_calendar_events,
    read_latest_calendars,
)
from houselights.session import run_in_parallel, materialise
from houselights.sources.workspace import Journal, Workspace

VENUE_PRODUCTION_KEY = ["venue_id", "production_id"]
PRODUCTION_DATE_KEY = [*VENUE_PRODUCTION_KEY, "local_date", "local_time"]
PRODUCTION_KEY = [
    "venue_id",
    "title",
    "production_id",
    "local_date",
    "local_time",
    "performance_id",
]

# The event columns required to resolve a performance id.
_REQUIRED_COLUMNS = [
    *EVENT_KEY,
    "title",
    "slug",
    "event_url",
    "local_date",
    "local_time",
]


def with_is_new_flags(calendar: DataFrame, productions: DataFrame) -> DataFrame:
    """Add ``is_new_date`` and ``is_new_production`` to flag keys missing from `productions`."""
    return (
        calendar.transform(with_presence, productions, PRODUCTION_DATE_KEY, "has_date")
        .transform(with_presence, productions, VENUE_PRODUCTION_KEY, "has_production")
        .selectExpr(
            "*",
            "NOT has_date AS is_new_date",
            "NOT has_production AS is_new_production",
        )
        .drop("has_date", "has_production")
    )


def build_new_production_dates(calendar: DataFrame, activities: DataFrame) -> DataFrame:
    """Build productions table rows from all activities on each page that has a new date.

    The production, title and location are taken from the page's earliest new event.
    """
    order_by = ["starts_utc", "production_id", "event_type", "location_name"]
    earliest_events = first_per_key(
        calendar.where("is_new_date"), ["venue_id", "event_url"], order_by
    )
    return (
        earliest_events.selectExpr(
            *VENUE_PRODUCTION_KEY,
            "title",
            "location_name",
            "slug",
            "event_url AS page_url"
        )
        .join(activities, "page_url")
        .withColumns(
            {
                "local_date": local_date("starts_utc"),
                "local_time": local_time("starts_utc"),
                "timestamp_ns": to_epoch_nanos("starts_utc"),
                "file_path": lit(None).cast("string"),
            }
        )
        .transform(first_per_key, PRODUCTION_KEY, ["starts_utc", "page_url"])
        .select(
            *PRODUCTION_KEY,
            "starts_utc",
            "timestamp_ns",
            "location_name",
            "slug",
            "file_path"
        )
    )


def with_performance_ids(calendar: DataFrame, productions: DataFrame) -> DataFrame:
    """Left join performance ids on production date and title: one row per match, null if none."""
    ids = productions.select(*PRODUCTION_KEY).distinct()
    return join_nulls_equal(calendar, ids, [*PRODUCTION_DATE_KEY, "title"], "left")


def classify_titles(calendar: DataFrame) -> DataFrame:
    """Classify each title with new dates by whether the production itself is new."""
    title_class = "IF(bool_or(is_new_production), 'new_production', 'new_performances')"
    return (
        calendar.where("is_new_date")
        .groupBy("venue_id", "title")
        .agg(
            expr(title_class).alias("title_class"),
            count_distinct("production_id", "local_date", "local_time").alias(
                "new_slots"
            ),
            F.min("starts_utc").alias("first_starts_utc"),
        )
    )


class RefreshPlan(NamedTuple):
    """Pending changes to the productions table, derived from the latest calendars.

    Attributes:
        venues: The venues with a valid calendar, even an empty one.
        calendar: Their events, flagged by :func:`with_is_new_flags`.
        stored: The distinct keys already in the table.
        changes: The rows to upsert, including ``change_kind`` if requested.
    """

    venues: DataFrame
    calendar: DataFrame
    stored: DataFrame
    changes: DataFrame

    def events(self) -> DataFrame:
        """Return the calendar events with performance ids from both stored and pending rows."""
        refreshed_keys = self.stored.union(self.changes.select(*PRODUCTION_KEY))
        return with_performance_ids(self.calendar, refreshed_keys)

    def apply(self, work: Workspace) -> None:
        """Upsert the changes into the productions table. This is idempotent."""
        work.productions.upsert(self.changes, PRODUCTION_KEY)


def _read_calendars_and_keys(
    work: Workspace, payloads: DataFrame | None = None
) -> list[DataFrame]:
    """Read the latest parsed calendars and the productions table's current distinct keys."""
    keys = work.productions.read(columns=PRODUCTION_KEY).distinct()
    return run_in_parallel(
        work.spark,
        lambda: read_latest_calendars(work, payloads),
        lambda: materialise(keys),
    )


def _read_new_dates(work: Workspace, calendar: DataFrame) -> DataFrame:
    urls = calendar.where("is_new_date").select("event_url")
    return build_new_production_dates(calendar, read_activities(work, urls))


def plan_refresh(
    work: Workspace,
    journal: Journal,
    whole_events: bool = True,
    change_kinds: bool = False,
) -> RefreshPlan:
    """Compute and journal the changes. `whole_events` keeps all event columns for storage.

    `change_kinds` labels rows as inserted or replaced, which takes another pass over the stored keys.
    """
    parsed, stored_keys = _read_calendars_and_keys(work)
    events = build_calendar_events(parsed).select(
        "*" if whole_events else _REQUIRED_COLUMNS
    )
    venues, calendar = run_in_parallel(
        work.spark,
        lambda: journal("venues", parsed.select("venue_id")),
        lambda: journal("calendar", with_is_new_flags(events, stored_keys)),
    )
    changes = _read_new_dates(work, calendar)
    if change_kinds:
        labelled_keys = stored_keys.withColumn("change_kind", lit("replaced"))
        changes = join_nulls_equal(changes, labelled_keys, PRODUCTION_KEY, "left")
        changes = changes.fillna({"change_kind": "inserted"})
    return RefreshPlan(
        venues, calendar, stored_keys, journal("production_dates", changes)
    )


def preview_events(
    work: Workspace, payloads: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the venues a refresh would cover, and their events with the ids it would assign."""
    parsed, stored_keys = _read_calendars_and_keys(work, payloads)
    calendar = materialise(
        with_is_new_flags(
            build_calendar_events(parsed).select(_REQUIRED_COLUMNS), stored_keys
        )
    )
    incoming_keys = _read_new_dates(work, calendar).select(*PRODUCTION_KEY)
    return parsed.select("venue_id"), with_performance_ids(
        calendar, stored_keys.union(incoming_keys)
    )


def productions_refresh(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Upsert all dates of each production that has a new date, and return the table's keys.

    ``change_kind`` indicates whether this run ``inserted``, ``replaced`` or ``kept`` a key. Each page
    maps to one production per run, so if two share a page, the later is deferred to the next run.
    """
    work = Workspace(spark, data_dir, **settings)

    def run_refresh(journal: Journal) -> DataFrame:
        plan = plan_refresh(work, journal, whole_events=False, change_kinds=True)
        plan.apply(work)
        return plan.changes.select(*PRODUCTION_KEY, "change_kind")

    changes = work.journalled("productions", run_refresh)
    keys = work.productions.read(columns=PRODUCTION_KEY).distinct()
    return join_nulls_equal(keys, changes, PRODUCTION_KEY, "left").fillna(
        {"change_kind": "kept"}
    )


def events_with_performance_ids(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Add performance ids to the latest calendar events and flag new productions."""
    _, events = preview_events(Workspace(spark, data_dir, **settings))
    return events.select(
        *EVENT_KEY, "performance_id", "title", "event_url", "is_new_production"
    )


def new_title_classes(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Classify titles as new productions or existing productions with new performances."""
    work = Workspace(spark, data_dir, **settings)
    return classify_titles(
        with_is_new_flags(read_latest_calendar_events(work), work.productions.read())
    )
