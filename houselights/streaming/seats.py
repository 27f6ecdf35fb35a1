"""Streaming jobs that derive seat state, hourly availability and bookable prices from polls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, max_by

from houselights.functions.times import hour_start
from houselights.operators.bitsets import merge, set_size
from houselights.plans.seats.polls import (
    PERFORMANCE_SEAT_KEY,
    POLL_KEY,
    POLL_SEAT_KEY,
    POLL_ZONE_KEY,
    SEAT_KEY,
    is_free,
    offer_price,
    build_seat_bitsets,
)
from houselights.sources.layouts import PERFORMANCE_BUCKET, partition_by_day
from houselights.sources.workspace import Workspace
from houselights.streaming.runner import for_each_batch, maintain_incremental_table

_PERFORMANCE_HOUR_KEY = ["performance_id", "hour_start"]


def merge_seat_states(seat_states: DataFrame) -> DataFrame:
    """Return the latest state for each seat, along with its earliest poll time."""
    return seat_states.groupBy(*PERFORMANCE_SEAT_KEY).agg(
        F.max("polled_at").alias("polled_at"),
        max_by("seat_status_id", "polled_at").alias("seat_status_id"),
        max_by("zone_id", "polled_at").alias("zone_id"),
        max_by("is_available", "polled_at").alias("is_available"),
        F.min("first_polled_at").alias("first_polled_at"),
    )


def hourly_availability(packed: DataFrame) -> DataFrame:
    """Compute the poll count and min, max and mean free seat counts per performance and hour.

    The input holds each poll's ``free`` seats as a bitset, which may span any number of rows.
    """
    return (
        merge(packed, "free")
        .groupBy(*_PERFORMANCE_HOUR_KEY, "polled_at")
        .agg(set_size("free").alias("free"))
        .groupBy(*_PERFORMANCE_HOUR_KEY)
        .agg(
            count("*").alias("poll_count"),
            F.min("free").alias("min_free"),
            F.max("free").alias("max_free"),
            avg("free").alias("mean_free"),
        )
    )


def bookable_polls(seats_and_offers: DataFrame) -> DataFrame:
    """Per poll, count free seats in zones with an offer and find the range of their lowest prices.

    Each input row is either a partial bitset of ``free`` seats or an offer. Grouping by zone
    combines the two without a many-to-many join between seats and offers.
    """
    return (
        merge(seats_and_offers, "free")
        .groupBy(*POLL_ZONE_KEY)
        .agg(set_size("free").alias("seats"), F.min("price").alias("price"))
        .where("seats > 0 AND price IS NOT NULL")
        .groupBy(*POLL_KEY)
        .agg(
            F.sum("seats").alias("bookable_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )


def stream_latest_seat_state(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Maintain a table of each seat's current status. A late poll never overwrites a newer one."""
    work = Workspace(spark, data_dir, **settings)
    seat_states = work.stream("seat_polls").select(
        *PERFORMANCE_SEAT_KEY,
        "polled_at",
        "seat_status_id",
        "zone_id",
        is_free().eqNullSafe(True).alias("is_available"),
        col("polled_at").alias("first_polled_at"),
    )
    table = work.table(
        "seat_states", seat_states.schema, partition_by=[PERFORMANCE_BUCKET]
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.update(
            batch_df,
            lambda existing_df: merge_seat_states(existing_df.unionByName(batch_df)),
        )

    for_each_batch(work, "seat_states", seat_states, upsert_batch)
    return table.read()


def stream_availability_windows(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Maintain hourly availability per performance. Late rows count in their event-time window."""
    work = Workspace(spark, data_dir, **settings)
    seats = work.stream("seat_polls").select(
        *POLL_SEAT_KEY, "seat_status_id", hour_start("polled_at").alias("hour_start")
    )
    return maintain_incremental_table(
        work,
        "hourly_availability",
        seats,
        keys=_PERFORMANCE_HOUR_KEY,
        partition=partition_by_day("hour_start"),
        condense=lambda batch_df: build_seat_bitsets(
            batch_df, [*_PERFORMANCE_HOUR_KEY, "polled_at"], free=is_free()
        ),
        compute=hourly_availability,
    )


def stream_poll_price_join(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Maintain each poll's price range by matching seat and price responses in any arrival order."""
    work = Workspace(spark, data_dir, **settings)
    seats = work.stream("seat_polls").where(is_free()).select(*POLL_ZONE_KEY, *SEAT_KEY)
    offers = work.stream("zone_prices").select(
        *POLL_ZONE_KEY, offer_price().alias("price")
    )
    is_seat = isnotnull("seat_id")
    return maintain_incremental_table(
        work,
        "bookable_polls",
        seats.dropna().unionByName(offers.dropna(), allowMissingColumns=True),
        keys=POLL_KEY,
        partition=partition_by_day("polled_at"),
        condense=lambda batch_df: build_seat_bitsets(
            batch_df, [*POLL_ZONE_KEY, "price"], free=is_seat
        ),
        compute=bookable_polls,
    )
