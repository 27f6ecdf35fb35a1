"""Events table maintenance: deduplication, reconciliation and archiving by location."""

from datetime import datetime
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    xxhash64,
)

from houselights.functions.times import local_date, local_time
from houselights.operators.joins import join_nulls_equal
from houselights.operators.keyed import first_per_key
from houselights.plans.events.calendar import EVENT_KEY
from houselights.plans.events.productions import PRODUCTION_KEY
from houselights.plans.events.selection import on_main_stage, starts_at_or_after
from houselights.session import materialise
from houselights.sources.files import FileSystemClient
from houselights.sources.layouts import LOCATION
from houselights.sources.tables import Table
from houselights.sources.workspace import Workspace

# Well below Spark's default split size, so that only small files are coalesced.
_READ_TASK_BYTES = 16 * 1024 * 1024


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events that have a start time, adding the original row count as ``copies``.

    Keeps the row with the lowest performance ID, then title. A row hash breaks remaining ties.
    """
    dated_events = events.where("starts_utc IS NOT NULL")
    deduplicated = first_per_key(
        dated_events, EVENT_KEY, ["performance_id", "title", xxhash64(*events.columns)]
    )
    row_counts = dated_events.groupBy(*EVENT_KEY).agg(count("*").alias("copies"))
    return join_nulls_equal(deduplicated, row_counts, EVENT_KEY)


def reconcile(events: DataFrame, productions: DataFrame) -> DataFrame:
    """Check, per performance, whether every event row has a match in the productions table."""
    event_keys = events.withColumns(
        {"local_date": local_date("starts_utc"), "local_time": local_time("starts_utc")}
    )
    production_keys = productions.select(*PRODUCTION_KEY, "file_path").distinct()
    is_matched = "productions > 0 AND title IS NOT NULL AND local_date IS NOT NULL"
    finding = f"""CASE
        WHEN sum(productions) = 0 THEN 'events_only' WHEN sum(events) = 0 THEN 'productions_only'
        WHEN bool_and(events = 0 OR ({is_matched})) THEN 'agree' ELSE 'differ' END"""
    return (
        event_keys.selectExpr(*PRODUCTION_KEY, "true AS is_event")
        .union(production_keys.selectExpr(*PRODUCTION_KEY, "false"))
        .where("performance_id IS NOT NULL")
        .groupBy(*PRODUCTION_KEY)
        .agg(
            expr("count_if(is_event) AS events"),
            expr("count_if(NOT is_event) AS productions"),
        )
        .groupBy("venue_id", "performance_id")
        .agg(
            F.sum("events").alias("event_rows"),
            F.sum("productions").alias("production_rows"),
            expr(finding).alias("finding"),
        )
    )


def events_store_dedupe(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Deduplicate the events table in place and quarantine rows without a start time."""
    work = Workspace(spark, data_dir, **settings)
    quarantine = work.table("events_without_start", work.events.schema)
    events = work.events.read()
    deduplicated = deduplicate_events(events)
    summary = materialise(
        deduplicated.select(*EVENT_KEY, "performance_id", "title", "copies")
    )
    # Skip rows already quarantined by an interrupted run, so that retries are idempotent.
    quarantine.rewrite(
        quarantine.read().union(
            events.where("starts_utc IS NULL").exceptAll(quarantine.read())
        )
    )
    work.events.rewrite(deduplicated)
    return summary


def store_reconciliation(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Reconcile the events table against the productions table and flag mismatches."""
    work = Workspace(spark, data_dir, **settings)
    return reconcile(work.events.read(), work.productions.read())


def _read_small_files(table: Table) -> DataFrame:
    """Read a table, coalescing partitions based on its size and the default parallelism.

    Spark adds an open cost of several megabytes per file, so it would otherwise launch a task
    for every few small files.
    """
    _, size_bytes = FileSystemClient(table.spark).extent(table.path)
    parallelism = table.spark.sparkContext.defaultParallelism
    return table.read().coalesce(max(ceil(size_bytes / _READ_TASK_BYTES), parallelism))


def events_partition_writes(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Write a compressed events archive partitioned by venue and location, and return its counts.

    Writes earlier months first, then appends events from the current month onwards. Main-stage
    partitions are then overwritten with bookable events only. Events without a location are
    not archived.
    """
    work = Workspace(spark, data_dir, **settings)
    events = work.events.read().where("location_name != ''")
    archive = work.table(
        "events_archive",
        work.events.schema,
        partition_by=["venue_id", LOCATION],
        options={"compression": "gzip"},
    )
    is_current = starts_at_or_after(datetime(work.as_of.year, work.as_of.month, 1))
    archive.overwrite(events.where(~is_current | isnull("starts_utc")))
    archive.append(events.where(is_current))
    archive.overwrite_partitions(
        events.where(on_main_stage() & isnotnull("performance_id"))
    )
    return (
        _read_small_files(archive)
        .groupBy("venue_id", "location_name")
        .agg(
            count("*").alias("row_count"),
            count_distinct("performance_id").alias("performance_count"),
        )
    )
