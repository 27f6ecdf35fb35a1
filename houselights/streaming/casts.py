"""Streaming job that upserts cast payloads into the casts table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, rank, struct

from houselights.operators.joins import absent_from, join_lookup
from houselights.plans.casts.announced import CAST_COLUMNS, cast_rows
from houselights.session import materialise
from houselights.sources.payloads import filter_by_type
from houselights.sources.workspace import Workspace
from houselights.streaming.runner import for_each_batch, parse_batch


def get_latest_casts(parsed_df: DataFrame) -> DataFrame:
    """Return each performance's cast rows from the latest parsed payload that contains any."""
    latest_first_window = Window.partitionBy("performance_id").orderBy(
        desc("fetched_at"), desc("payload_id")
    )
    casts_df = cast_rows(parsed_df.where("performance_id IS NOT NULL"))
    return (
        casts_df.withColumn("age", rank().over(latest_first_window))
        .where("age = 1")
        .drop("age")
    )


def upsert_casts(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Upsert casts, replacing a performance's entire cast only with a strictly newer version."""
    version = struct("fetched_at", "payload_id")
    versions_df = (
        existing_df.where("payload_id IS NOT NULL")
        .groupBy("performance_id")
        .agg(F.max(version).alias("stored_version"))
    )
    updates_df = (
        join_lookup(incoming_df, versions_df, ["performance_id"], "left")
        .where(isnull("stored_version") | (version > col("stored_version")))
        .drop("stored_version")
    )
    return absent_from(existing_df, updates_df, ["performance_id"]).unionByName(
        updates_df
    )


def stream_cast_upsert(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Replace a performance's cast whenever a newer valid payload arrives, and return the table."""
    work = Workspace(spark, data_dir, **settings)
    stream_name, table = "cast_upsert", work.casts

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialise(
            get_latest_casts(parse_batch(work, stream_name, batch_df, batch_id))
        )
        table.update(
            incoming_df, lambda existing_df: upsert_casts(existing_df, incoming_df)
        )

    for_each_batch(
        work,
        stream_name,
        filter_by_type(work.stream("api_payloads"), "cast"),
        upsert_batch,
    )
    return table.read(columns=[*CAST_COLUMNS, "payload_id"])
