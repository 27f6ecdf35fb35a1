"""Compact per-venue event snapshots that let the dashboard avoid a full table scan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from houselights.functions.times import from_epoch_millis, local_date, local_time
from houselights.functions.typed_json import INTEGER, TEXT, TEXT_OR_INTEGER
from houselights.operators.joins import absent_from
from houselights.plans.events.productions import preview_events
from houselights.session import materialise
from houselights.sources.documents import snapshot_rows
from houselights.sources.snapshots import has_snapshot, read_snapshot, write_snapshot
from houselights.sources.workspace import Workspace

SNAPSHOT_NAME = "events_snapshot"

# Maps each served column to its source field and type in a landed snapshot document.
_DOCUMENT_SCHEMA = {
    "production_id": ("productionId", INTEGER),
    "performance_id": ("performanceId", TEXT_OR_INTEGER),
    "title": ("title", TEXT),
    "location_name": ("location", TEXT),
    "event_url": ("url", TEXT),
    "starts_utc": ("timestamp", INTEGER),
}
_SERVED_COLUMNS = ["venue_id", *_DOCUMENT_SCHEMA]


def publish_snapshot(
    work: Workspace, events: DataFrame, venues: DataFrame | None = None
) -> DataFrame:
    """Overwrite the snapshots of `venues` (all by default), then read back every snapshot."""
    snapshot_df = events.select(
        "venue_id",
        "location_name",
        local_date("starts_utc").alias("local_date"),
        local_time("starts_utc").alias("local_time"),
        "title",
        "performance_id",
        "production_id",
        "starts_utc",
        "event_url",
    )
    write_snapshot(snapshot_df, work.path(SNAPSHOT_NAME), by=["venue_id"], only=venues)
    return read_snapshot(work.spark, work.path(SNAPSHOT_NAME))


def parse_snapshot_documents(documents: DataFrame) -> DataFrame:
    """Parse each venue's latest landed snapshot document into typed rows."""
    parsed = snapshot_rows(
        documents.where(col("doc_name") == SNAPSHOT_NAME), _DOCUMENT_SCHEMA
    )
    return parsed.withColumn("starts_utc", from_epoch_millis("starts_utc")).select(
        *_SERVED_COLUMNS
    )


def _exclude_served_venues(df: DataFrame, served_events: DataFrame) -> DataFrame:
    return absent_from(df, served_events, ["venue_id"])


def _read_stored_snapshots(work: Workspace) -> DataFrame:
    """Read the stored snapshots, falling back to landed documents for venues without one."""
    documents = work.landed("store_documents")
    path = f"{work.store_dir}/{SNAPSHOT_NAME}"
    if not (work.store_dir and has_snapshot(work.spark, path)):
        return parse_snapshot_documents(documents)
    published = read_snapshot(work.spark, path).select(*_SERVED_COLUMNS)
    return published.union(
        parse_snapshot_documents(_exclude_served_venues(documents, published))
    )


def read_served_events(work: Workspace) -> DataFrame:
    """Read the dashboard's events, with ``origin`` identifying each venue's data source."""
    snapshots = materialise(_read_stored_snapshots(work))
    _, fallback_events = preview_events(
        work, _exclude_served_venues(work.landed("api_payloads"), snapshots)
    )
    return snapshots.withColumn("origin", lit("snapshot")).union(
        fallback_events.select(*_SERVED_COLUMNS, lit("payload"))
    )


def events_snapshot_publish(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Publish the events table as a typed JSON snapshot per venue, and read it back."""
    work = Workspace(spark, data_dir, **settings)
    return publish_snapshot(work, work.events.read())


def events_snapshot_or_source(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Serve each venue's events from its snapshot, falling back to payloads if it has no rows.

    Payloads and pages are only parsed for venues that need the fallback.
    """
    return read_served_events(Workspace(spark, data_dir, **settings))
