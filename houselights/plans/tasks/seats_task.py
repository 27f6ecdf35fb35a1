"""The seats task: enriches polled seats with zone, position, price, status and availability."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when, xxhash64

from houselights.domain import FREE
from houselights.operators.joins import absent_from
from houselights.operators.parts import PARTITION_COL, BalancedPartitioner
from houselights.operators.skew import HOT_KEY_ROWS, hot_rows
from houselights.plans.seats.hall import stored_positions, stored_statuses
from houselights.plans.seats.polls import POLL_KEY
from houselights.plans.seats.priced import (
    Responses,
    derive_table_by_performance,
    build_priced_seats,
    with_status,
)
from houselights.session import run_in_parallel, materialise
from houselights.sources.layouts import PERFORMANCE_BUCKET
from houselights.sources.workspace import Workspace


def _check_polls(work: Workspace, responses: Responses, path_prefix: str) -> DataFrame:
    """Report polls whose prices have not landed, and return row counts per poll and venue."""
    poll_counts = materialise(responses.seats.groupBy(*POLL_KEY, "venue_id").count())
    unpriced_polls = absent_from(
        poll_counts.select(*POLL_KEY), responses.prices, POLL_KEY
    ).distinct()
    work.report(f"{path_prefix}polls_without_prices", unpriced_polls)
    return poll_counts


def _plan_partitions(poll_counts: DataFrame) -> BalancedPartitioner:
    """Align partitions with the seats table's buckets, splitting only hot performances by poll."""
    is_hot = hot_rows(poll_counts, ["performance_id"], HOT_KEY_ROWS, weight="count")
    partition_hash = xxhash64("performance_id")
    if is_hot is not None:
        partition_hash = when(is_hot, xxhash64(*POLL_KEY)).otherwise(partition_hash)
    return BalancedPartitioner(poll_counts, PERFORMANCE_BUCKET.value(), partition_hash)


def seats_task_run(
    spark: SparkSession,
    data_dir: str,
    available_statuses: Collection[int] = (FREE,),
    performance_id: int | None = None,
    **settings,
) -> DataFrame:
    """Store the seats of all polls, or of one performance's polls, with prices and positions.

    Positions and status labels are built for venues that have none. Polls without prices are
    reported, as is the available seat count of every other poll. With a persistent store, only
    performances whose responses, hall or available statuses have changed are repriced.

    Pricing shuffles each seat once, to the task that joins and writes it. Only polls that are too
    large for a single task go through joins that Spark can split to handle skew.
    """
    work = Workspace(spark, data_dir, **settings)
    responses, path_prefix = Responses.landed(work), ""
    if performance_id is not None:
        responses = responses.of_performance(performance_id)
        path_prefix = f"performances/{performance_id:d}/"
    poll_counts, positions, statuses = run_in_parallel(
        spark,
        lambda: _check_polls(work, responses, path_prefix),
        lambda: stored_positions(work),
        lambda: stored_statuses(work),
    )
    is_hot = hot_rows(poll_counts, POLL_KEY, HOT_KEY_ROWS, weight="count")
    is_available = col("seat_status_id").isin(*available_statuses)

    def enrich_seats(
        selected_responses: Responses, partitioner: BalancedPartitioner | None = None
    ) -> DataFrame:
        priced_seats = build_priced_seats(selected_responses, positions, partitioner)
        return with_status(priced_seats, statuses, is_available, partitioner).drop(
            PARTITION_COL
        )

    def build_partitioned_seats(
        selected_responses: Responses, selected_counts: DataFrame
    ) -> DataFrame:
        if is_hot is None:
            return enrich_seats(selected_responses, _plan_partitions(selected_counts))
        regular_seats = enrich_seats(
            selected_responses.where(~is_hot),
            _plan_partitions(selected_counts.where(~is_hot)),
        )
        skewed_seats = enrich_seats(selected_responses.where(is_hot)).withColumn(
            "bucket", PERFORMANCE_BUCKET.value()
        )
        return regular_seats.unionByName(
            skewed_seats.hint("rebalance", "bucket").drop("bucket")
        )

    table = derive_table_by_performance(
        work,
        f"{path_prefix}seats",
        responses,
        build_partitioned_seats,
        poll_counts,
        is_gathered=True,
    )
    seats = table.refresh(
        lambda: responses.digests([positions, statuses], available_statuses)
    )
    available_counts = seats.groupBy(*POLL_KEY).agg(
        count_if("is_available").alias("available_count")
    )
    work.report(f"{path_prefix}available_seats", available_counts)
    return seats
