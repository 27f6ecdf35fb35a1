"""Streaming jobs that store each event's earliest listing and deduplicate performances."""

from pyspark.sql import DataFrame, SparkSession

from houselights.operators.keyed import first_per_key
from houselights.operators.skew import drop_nearby_repeats
from houselights.plans.events.calendar import (
    EVENT_KEY,
    LISTING_ORDER,
    explode_event_listings,
)
from houselights.session import materialise
from houselights.sources.layouts import VENUE_BUCKET, partition_by_quarter
from houselights.sources.payloads import filter_by_type
from houselights.sources.tables import Table
from houselights.sources.workspace import Workspace, with_starts_utc
from houselights.streaming.runner import for_each_batch, parse_batch, run_stream

_FIRST_LISTINGS_SCHEMA = """
    venue_id bigint, event_type string, production_id bigint, location_name string,
    starts_utc timestamp_ntz, title string, first_payload_id bigint,
    first_fetched_at timestamp_ntz"""

_OLDEST_FIRST = ["first_fetched_at", "first_payload_id"]


def merge_first_listings(table: Table, parsed_df: DataFrame) -> None:
    """Upsert events from parsed calendars, skipping those already listed by an earlier payload.

    Most calendars duplicate the previous one, and a batch of duplicates rewrites no data.
    """
    listings_df = explode_event_listings(parsed_df).withColumnsRenamed(
        {"payload_id": "first_payload_id", "fetched_at": "first_fetched_at"}
    )
    earliest_df = first_per_key(
        listings_df, EVENT_KEY, _OLDEST_FIRST + LISTING_ORDER
    ).select(*table.schema.names)
    if not table.exists():
        table.overwrite(earliest_df)
        return
    earliest_df = materialise(earliest_df)
    candidates_df = (
        table.read_partitions(earliest_df)
        .selectExpr("*", "false AS is_fresh")
        .union(earliest_df.selectExpr("*", "true"))
    )
    updates_df = first_per_key(
        candidates_df, EVENT_KEY, [*_OLDEST_FIRST, "is_fresh"]
    ).where("is_fresh")
    table.upsert(materialise(updates_df), EVENT_KEY)


def stream_new_events(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Ingest calendars incrementally, keeping one row per event from its earliest payload."""
    work = Workspace(spark, data_dir, **settings)
    name = "first_listings"
    table = work.table(
        name,
        _FIRST_LISTINGS_SCHEMA,
        partition_by=[partition_by_quarter("starts_utc"), VENUE_BUCKET],
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_first_listings(table, parse_batch(work, name, batch_df, batch_id))

    for_each_batch(
        work, name, filter_by_type(work.stream("api_payloads"), "events"), upsert_batch
    )
    return table.read()


def stream_performance_dedupe(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Append each performance to a table exactly once, even with duplicate or late-arriving rows.

    Spark's state store tracks the emitted IDs, and the file sink commits each batch once.
    """
    work = Workspace(spark, data_dir, **settings)
    name = "distinct_performances"
    performances = (
        with_starts_utc(
            work.stream("stored_events").where("performance_id IS NOT NULL")
        )
        .select("performance_id", "venue_id", "title", "location_name", "starts_utc")
        .transform(drop_nearby_repeats, "performance_id")
        .dropDuplicates(["performance_id"])
    )
    path = work.path(name)
    run_stream(
        work, name, performances.writeStream.format("parquet").option("path", path)
    )
    return spark.read.schema(performances.schema).parquet(path)
