"""Current seat availability, based on each performance's latest poll.

Earlier polls are never used as a fallback and are filtered out before pricing.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    when,
)

from houselights.domain import LATE_ARRIVAL_GRACE_PERIOD
from houselights.functions.text import parse_canonical_int, whole_number
from houselights.operators.keyed import first_per_key, top_n_per_key
from houselights.operators.runs import find_consecutive_blocks
from houselights.plans.events.selection import read_current_events, starts_after
from houselights.plans.seats.hall import stored_positions
from houselights.plans.seats.polls import (
    SEAT_KEY,
    is_free,
    get_latest_polls,
    with_offer,
)
from houselights.plans.seats.priced import Responses, build_priced_seats
from houselights.session import run_in_parallel, materialise
from houselights.sources.workspace import Workspace

MAX_SEAT_CHOICES = 5


def read_latest_responses(
    work: Workspace, performance_id: int | None = None
) -> tuple[Responses, DataFrame]:
    """Return the latest poll responses for one or all performances, plus the seat positions."""
    responses = Responses.landed(work)
    if performance_id is not None:
        responses = responses.of_performance(performance_id)
    latest_polls, positions = run_in_parallel(
        work.spark,
        lambda: materialise(get_latest_polls(responses.seats)),
        lambda: stored_positions(work),
    )
    return responses.of_polls(latest_polls), positions


def get_upcoming_performances(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return each upcoming performance's title, next start time and numeric ID as used in polls."""
    numeric_id = parse_canonical_int("performance_id")
    upcoming = events.where(
        starts_after(as_of - LATE_ARRIVAL_GRACE_PERIOD) & numeric_id.isNotNull()
    )
    earliest = first_per_key(upcoming, ["performance_id"], ["starts_utc", "title"])
    return earliest.select(numeric_id.alias("performance_id"), "title", "starts_utc")


def find_cheapest_seats(
    seats: DataFrame, performances: DataFrame, max_choices: int = MAX_SEAT_CHOICES
) -> DataFrame:
    """Return the cheapest available seats for each performance, ranked from 1."""
    available_seats = seats.where(is_free() & isnotnull("price"))
    cheapest = top_n_per_key(
        available_seats,
        ["performance_id"],
        ["price", *SEAT_KEY],
        max_choices,
        "choice_no",
    )
    return cheapest.join(performances, "performance_id").select(
        "performance_id",
        "choice_no",
        "title",
        "starts_utc",
        *SEAT_KEY,
        "seat_name",
        "zone_name",
        "price",
    )


def find_free_seat_blocks(seats: DataFrame, prices: DataFrame) -> DataFrame:
    """Find blocks of two or more adjacent seats that are available and priced.

    Expects one poll per performance.
    """
    seat_row_key = ["performance_id", "section_id", "seat_row"]
    available_seats = (
        seats.withColumn("number", whole_number("seat_number"))
        .where(is_free() & expr("seat_row IS NOT NULL AND number > 0"))
        .transform(with_offer, prices)
        .groupBy(*seat_row_key, "number")
        .agg(F.min("price").alias("price"))
    )
    blocks = find_consecutive_blocks(
        available_seats, seat_row_key, "number", "price"
    ).where("length > 1")
    return blocks.withColumnsRenamed({"length": "seat_count", "price": "total_price"})


def compute_sell_through(seats: DataFrame) -> DataFrame:
    """Roll up sell-through and unsold value by venue and general zone, by venue, and overall."""
    by_performance = seats.groupBy("venue_id", "zone_general", "performance_id").agg(
        count("*").alias("seats"),
        count_if(is_free()).alias("available"),
        F.sum(when(is_free(), col("price"))).alias("unsold"),
    )
    grain = "CASE grouping_id() WHEN 0 THEN 'zone' WHEN 1 THEN 'venue' ELSE 'all' END"
    totals = by_performance.rollup("venue_id", "zone_general").agg(
        expr(grain).alias("grain"),
        count_distinct("performance_id").alias("performance_count"),
        F.sum("seats").alias("seat_count"),
        F.sum("available").alias("available_count"),
        expr("1 - sum(available) / sum(seats) AS taken_share"),
        expr("coalesce(sum(unsold), 0D) AS unsold_value"),
    )
    return totals.select("grain", *[name for name in totals.columns if name != "grain"])


def cheapest_upcoming_seats(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Find the five cheapest seats currently available for each upcoming performance."""
    work = Workspace(spark, data_dir, **settings)
    seats = build_priced_seats(*read_latest_responses(work))
    return find_cheapest_seats(
        seats, get_upcoming_performances(read_current_events(work), work.as_of)
    )


def adjacent_free_seats(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Find blocks of adjacent available seats and their total price, for group bookings."""
    responses = Responses.landed(Workspace(spark, data_dir, **settings))
    latest_responses = responses.of_polls(get_latest_polls(responses.seats))
    return find_free_seat_blocks(latest_responses.seats, latest_responses.prices)


def zone_sell_through(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Aggregate current availability and unsold value by venue and zone, with subtotals."""
    return compute_sell_through(
        build_priced_seats(
            *read_latest_responses(Workspace(spark, data_dir, **settings))
        )
    )
