"""Derive the events and casts each viewer has seen from the visit times they entered."""

import logging
from collections.abc import Iterator

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, isnotnull, when

from houselights.domain import REHEARSAL_TITLE
from houselights.functions.times import format_minute, to_local
from houselights.operators.joins import absent_from, with_presence
from houselights.plans.casts.announced import ROLE_COLUMNS
from houselights.plans.events.selection import on_main_stage
from houselights.sources.snapshots import has_snapshot, read_snapshot, write_snapshot
from houselights.sources.workspace import Workspace

log = logging.getLogger(__name__)

SEEN_EVENT_COLUMNS = ["viewer_id", "venue_id", "performance_id", "title", "starts_utc"]

_SEEN_CASTS = "seen_casts"
_SNAPSHOT = "seen_casts_snapshot"


def seen_events(visits: DataFrame, events: DataFrame) -> DataFrame:
    """Return the titled main-stage events of the performance at each visit's venue and minute.

    If several performances start in the same minute, the highest ID is chosen. If that one is a
    rehearsal, the visit produces no rows. Ties are broken on the events side, before joining visits.
    """
    main_stage_events = events.where(on_main_stage()).dropna(
        subset=["performance_id", "starts_utc"]
    )
    start_minute = format_minute(to_local("starts_utc")).alias("seen_minute")
    performance_by_minute = main_stage_events.groupBy("venue_id", start_minute).agg(
        F.max("performance_id").alias("performance_id")
    )
    non_rehearsals = (
        main_stage_events.where(col("title") != REHEARSAL_TITLE)
        .select(*SEEN_EVENT_COLUMNS[1:])
        .distinct()
    )
    events_by_minute = performance_by_minute.join(
        non_rehearsals, ["venue_id", "performance_id"]
    )
    return (
        visits.join(events_by_minute, ["venue_id", "seen_minute"])
        .select(*SEEN_EVENT_COLUMNS)
        .distinct()
    )


def seen_casts(viewer_events: DataFrame, casts: DataFrame) -> DataFrame:
    """Join each seen event to its performance's cast rows."""
    return viewer_events.join(
        casts.select("performance_id", *ROLE_COLUMNS), "performance_id"
    ).select(*SEEN_EVENT_COLUMNS, *ROLE_COLUMNS)


def count_seen_cast_rows(viewer_events: DataFrame, casts: DataFrame) -> DataFrame:
    """Count cast, seen event and :func:`seen_casts` rows per venue and performance.

    A seen event matches every cast row of its performance, regardless of venue, so the joined row
    count can be computed without running the join.
    """
    cast_size = F.sum("cast_rows").over(Window.partitionBy("performance_id"))
    joined_count = when(
        isnotnull("performance_id"), col("seen_event_rows") * cast_size
    ).otherwise(0)
    return (
        casts.selectExpr("venue_id", "performance_id", "true AS is_cast")
        .union(viewer_events.selectExpr("venue_id", "performance_id", "false"))
        .groupBy("venue_id", "performance_id")
        .agg(
            expr("count_if(is_cast) AS cast_rows"),
            expr("count_if(NOT is_cast) AS seen_event_rows"),
        )
        .withColumn("seen_cast_rows", joined_count)
    )


def find_seen_without_cast(
    viewer_events: DataFrame, casts: DataFrame, missing_casts: DataFrame
) -> DataFrame:
    """Return seen performances that have no cast, with a viewer count and ``is_known_missing``."""
    performance_key = ["venue_id", "performance_id"]
    return (
        absent_from(viewer_events, casts, ["performance_id"])
        .groupBy(*performance_key)
        .agg(
            F.min("starts_utc").alias("starts_utc"),
            count_distinct("viewer_id").alias("viewer_count"),
        )
        .transform(with_presence, missing_casts, performance_key, "is_known_missing")
    )


def resolve_visits(work: Workspace) -> DataFrame:
    """Compute :func:`seen_events` for all landed visits against the current events table."""
    return seen_events(work.landed("seen_times"), work.events.read())


def publish_seen_events(work: Workspace) -> DataFrame:
    """Overwrite the seen events table."""
    return work.publish("seen_events", resolve_visits(work))


def publish_seen_casts(work: Workspace, viewer_events: DataFrame) -> DataFrame:
    """Overwrite the seen casts table, then its snapshot. Snapshot failures are only logged."""
    table = work.publish(_SEEN_CASTS, seen_casts(viewer_events, work.casts.read()))
    try:
        write_snapshot(table, work.path(_SNAPSHOT))
    except (PySparkException, Py4JJavaError):
        log.exception(
            "The seen casts are stored, but their snapshot could not be written."
        )
    return table


def read_stored_seen_casts(work: Workspace) -> Iterator[DataFrame]:
    """Yield the seen casts snapshot and then the table, skipping either if it does not exist."""
    snapshot_path = f"{work.store_dir}/{_SNAPSHOT}"
    if work.store_dir and has_snapshot(work.spark, snapshot_path):
        yield read_snapshot(work.spark, snapshot_path)
    if (table := work.published(_SEEN_CASTS)) is not None:
        yield table


def seen_events_refresh(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Match viewer-entered visit times to performances and store the result."""
    return publish_seen_events(Workspace(spark, data_dir, **settings))


def seen_casts_refresh(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Rebuild the table of all cast members that each viewer has seen, with title and time."""
    work = Workspace(spark, data_dir, **settings)
    return publish_seen_casts(work, resolve_visits(work))


def seen_without_cast(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """List seen performances with no stored cast, so their casts can be fetched first."""
    work = Workspace(spark, data_dir, **settings)
    return find_seen_without_cast(
        resolve_visits(work), work.casts.read(), work.missing_casts.read()
    )
