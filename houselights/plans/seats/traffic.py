"""Summary statistics over all polls, computed in bounded memory regardless of poll count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    bit_count,
    col,
    count,
    explode,
    inline,
    lit,
    percentile_approx,
)

from houselights.plans.seats.polls import (
    POLL_ZONE_KEY,
    is_free,
    build_seat_bitsets,
    with_offer,
)
from houselights.sources.workspace import Workspace

PERCENTILES = (10, 25, 50, 75, 90, 99)

# A quantile's rank error is at most the venue's value count divided by this accuracy.
QUANTILE_ACCURACY = 1000

HOT_KEY_PERCENT = 1


def compute_price_quantiles(seat_polls: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute approximate quantiles of the lowest offers for free seats, per venue.

    Seats are shuffled as bitsets and only exploded into rows just before the quantile sketch.
    """
    free_bitsets = build_seat_bitsets(
        seat_polls.where(is_free()), [*POLL_ZONE_KEY, "venue_id"], seats=lit(True)
    )
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    return (
        with_offer(free_bitsets, prices)
        .select(
            "venue_id",
            explode(array_repeat("price", bit_count("seats"))).alias("price"),
        )
        .groupBy("venue_id")
        .agg(
            count("*").alias("value_count"),
            percentile_approx("price", probabilities, QUANTILE_ACCURACY).alias("price"),
        )
        .withColumn("percent_point", lit(list(PERCENTILES)))
        .select("venue_id", "value_count", inline(arrays_zip("percent_point", "price")))
        .select("venue_id", "percent_point", "value_count", "price")
    )


def find_busiest_performances(
    seat_polls: DataFrame, min_percent: float = HOT_KEY_PERCENT
) -> DataFrame:
    """Return the performances with at least `min_percent` of all rows, including duplicates.

    The counts are exact. Partial aggregation shuffles one row per performance per task, which costs
    no more than a sketch would, and the total comes from the files' row counts.
    """
    total_rows = seat_polls.count()
    return (
        seat_polls.groupBy("performance_id")
        .agg(count("*").alias("estimated_rows"))
        .where(col("estimated_rows") * 100 >= total_rows * min_percent)
        .withColumn("total_rows", lit(total_rows).cast("bigint"))
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Estimate the price distribution of each venue's free seats across all polls."""
    workspace = Workspace(spark, data_dir, **settings)
    return compute_price_quantiles(
        workspace.landed("seat_polls"), workspace.landed("zone_prices")
    )


def approx_most_polled(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Find the performances that account for at least one percent of all polling traffic."""
    return find_busiest_performances(
        Workspace(spark, data_dir, **settings).landed("seat_polls")
    )
