"""Seat availability and price history across polls."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from houselights.domain import IN_BASKET
from houselights.functions.text import whole_number
from houselights.functions.times import hour_start
from houselights.operators.joins import join_lookup
from houselights.operators.runs import collapse_runs
from houselights.operators.series import as_of_join, with_running_aggregates
from houselights.operators.skew import hot_rows
from houselights.plans.seats.polls import (
    PERFORMANCE_SEAT_KEY,
    PERFORMANCE_ZONE_KEY,
    POLL_KEY,
    count_distinct_seats,
    is_free,
    get_lowest_offers,
)
from houselights.plans.tasks.requests import read_seats_requests, wanted_statuses
from houselights.session import materialise
from houselights.sources.workspace import Workspace


def compute_poll_availability(seat_polls: DataFrame) -> DataFrame:
    """Count total, free and in-basket seats per poll, with the free delta and running minimum."""
    conditions = {
        "seat_count": lit(True),
        "free_count": is_free(),
        "basket_count": col("seat_status_id") == IN_BASKET,
    }
    counts = materialise(count_distinct_seats(seat_polls, POLL_KEY, **conditions))
    running_aggs = {
        "previous": (F.max, struct("polled_at", "free_count")),
        "lowest": (F.min, "free_count"),
    }
    polls = with_running_aggregates(
        counts, ["performance_id"], ["polled_at"], hour_start("polled_at"), running_aggs
    )
    return polls.selectExpr(
        *counts.columns,
        "free_count - previous.free_count AS free_change",
        "least(free_count, lowest) AS lowest_free_so_far",
    )


def get_availability_as_of_requests(
    requests: DataFrame, seat_polls: DataFrame
) -> DataFrame:
    """Count the seats matching each single-performance request's filter, as of the request time."""
    counts = materialise(
        count_distinct_seats(seat_polls, [*POLL_KEY, "seat_status_id"], seats=lit(True))
    )
    parsed_requests = requests.withColumn(
        "performance_id", whole_number("performance_ref")
    )
    performance_requests = parsed_requests.dropna(subset="performance_id")
    count_expr = (
        "IF(polled_at IS NULL, NULL, coalesce(sum(seats), 0)) AS available_count"
    )
    return (
        as_of_join(
            performance_requests,
            counts,
            ["performance_id"],
            "requested_at",
            "polled_at",
        )
        .transform(wanted_statuses)
        .transform(join_lookup, counts, [*POLL_KEY, "seat_status_id"], "left")
        .groupBy("request_id", *POLL_KEY)
        .agg(expr(count_expr))
    )


def build_status_runs(
    seat_polls: DataFrame, is_hot_key: Column | None = None
) -> DataFrame:
    """Build equal-status runs per seat; see :func:`~houselights.operators.runs.collapse_runs`."""
    valid_polls = seat_polls.where("seat_status_id IS NOT NULL")
    return collapse_runs(
        valid_polls, PERFORMANCE_SEAT_KEY, "polled_at", "seat_status_id", is_hot_key
    )


def build_free_intervals(
    seat_polls: DataFrame, is_hot_key: Column | None = None
) -> DataFrame:
    """Return each interval in which a seat stayed free, with the status that ended it."""
    free_runs = build_status_runs(seat_polls, is_hot_key).where(is_free())
    return free_runs.selectExpr(
        *PERFORMANCE_SEAT_KEY,
        "first_at AS first_free_at",
        "last_at AS last_free_at",
        "length AS poll_count",
        "next_at AS taken_at",
        "next_value AS taken_status_id",
        "previous_at IS NOT NULL AS is_return",
    )


def build_price_periods(
    prices: DataFrame, is_hot_key: Column | None = None
) -> DataFrame:
    """Build gapless validity periods (SCD Type 2) for each zone's lowest offer."""
    runs = collapse_runs(
        get_lowest_offers(prices),
        PERFORMANCE_ZONE_KEY,
        "polled_at",
        "price",
        is_hot_key,
    )
    return runs.selectExpr(
        *PERFORMANCE_ZONE_KEY,
        "first_at AS valid_from",
        "next_at AS valid_to",
        "price",
        "length AS poll_count",
    )


def availability_history(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Track each performance's free seat count across polls."""
    return compute_poll_availability(
        Workspace(spark, data_dir, **settings).landed("seat_polls")
    )


def request_time_availability(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Compute point-in-time availability for each seats request, using its status filter."""
    workspace = Workspace(spark, data_dir, **settings)
    return get_availability_as_of_requests(
        read_seats_requests(workspace), workspace.landed("seat_polls")
    )


def seat_free_spells(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Measure how long each seat stayed free, and whether it had been taken before."""
    seat_polls = Workspace(spark, data_dir, **settings).landed("seat_polls")
    return build_free_intervals(seat_polls, hot_rows(seat_polls, PERFORMANCE_SEAT_KEY))


def zone_price_history(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Publish each zone's price history, collapsing the price polls into validity periods."""
    workspace = Workspace(spark, data_dir, **settings)
    prices = workspace.landed("zone_prices")
    periods = build_price_periods(prices, hot_rows(prices, PERFORMANCE_ZONE_KEY))
    return workspace.publish("zone_price_history", periods)
