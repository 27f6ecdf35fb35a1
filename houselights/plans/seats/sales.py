"""Infer ticket sales and returns from seat status changes between consecutive polls."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from houselights.domain import DASHBOARD_STATUSES
from houselights.functions.times import local_date
from houselights.operators.series import with_next_observation
from houselights.operators.skew import hot_rows
from houselights.plans.seats.polls import (
    PERFORMANCE_SEAT_KEY,
    POLL_KEY,
    POLL_SEAT_KEY,
    with_offer,
)
from houselights.sources.workspace import Workspace

_PERFORMANCE_DAY_KEY = ["performance_id", "sale_date"]


def detect_seat_transitions(
    seat_polls: DataFrame, is_hot_key: Column | None = None
) -> DataFrame:
    """Emit one row per seat sale (``is_sale``) or return, dated by the poll that detected it.

    ``polled_at`` and ``zone_id`` come from the observation in which the seat was available.
    """
    is_available = col("seat_status_id").isin(*DASHBOARD_STATUSES).alias("is_available")
    valid_polls = seat_polls.where("seat_status_id IS NOT NULL")
    observations = valid_polls.select(*POLL_SEAT_KEY, "zone_id", is_available)
    return (
        with_next_observation(
            observations, PERFORMANCE_SEAT_KEY, "polled_at", is_hot_key
        )
        .where("is_available != next.is_available")
        .select(
            "performance_id",
            local_date("next.polled_at").alias("sale_date"),
            col("is_available").alias("is_sale"),
            expr("IF(is_available, polled_at, next.polled_at) AS polled_at"),
            expr("IF(is_available, zone_id, next.zone_id) AS zone_id"),
        )
    )


def build_daily_ledger(
    transitions: DataFrame, prices: DataFrame, polls: DataFrame
) -> DataFrame:
    """Aggregate sale and return counts and values for each local date a performance was polled."""
    totals = (
        with_offer(transitions, prices, "left")
        .groupBy(*_PERFORMANCE_DAY_KEY)
        .agg(
            expr("count_if(is_sale) AS sold_count"),
            expr("count_if(NOT is_sale) AS returned_count"),
            expr("count_if(price IS NULL) AS unpriced_count"),
            expr("sum(price) FILTER (WHERE is_sale) AS sold_value"),
            expr("sum(price) FILTER (WHERE NOT is_sale) AS returned_value"),
        )
    )
    poll_dates = polls.select(
        "performance_id", local_date("polled_at").alias("sale_date")
    ).distinct()
    cumulative_window = Window.partitionBy("performance_id").orderBy("sale_date")
    net_sold = F.sum(col("sold_count") - col("returned_count")).over(cumulative_window)
    return (
        poll_dates.join(totals, _PERFORMANCE_DAY_KEY, "left")
        .fillna(0)
        .withColumn("net_sold_to_date", net_sold)
    )


def ticket_sales_ledger(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Infer the daily count and value of seats sold and returned for each performance.

    Seats in a basket do not count as sold. A seat is valued at its zone's lowest offer in the poll
    where it was available.
    """
    workspace = Workspace(spark, data_dir, **settings)
    seat_polls = workspace.landed("seat_polls")
    transitions = detect_seat_transitions(
        seat_polls, hot_rows(seat_polls, PERFORMANCE_SEAT_KEY)
    )
    return build_daily_ledger(
        transitions,
        workspace.landed("zone_prices"),
        seat_polls.select(*POLL_KEY).distinct(),
    )
