"""Key columns and aggregations of poll data that several jobs share.

A *poll* is a snapshot of a performance's seats, prices and zones. Responses may land twice, so rows
with the same poll and seat are duplicates. An *offer* is a price that is enabled and finite.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr

from houselights.domain import FREE
from houselights.operators.bitsets import pack, set_size
from houselights.operators.joins import join_lookup

POLL_KEY = ["performance_id", "polled_at"]
SEAT_KEY = ["seat_id", "section_id"]
POLL_SEAT_KEY = [*POLL_KEY, *SEAT_KEY]
POLL_ZONE_KEY = [*POLL_KEY, "zone_id"]
PERFORMANCE_SEAT_KEY = ["performance_id", *SEAT_KEY]
PERFORMANCE_ZONE_KEY = ["performance_id", "zone_id"]


def offer_price() -> Column:
    """Return ``price`` if it is enabled and finite, otherwise null."""
    return expr("IF(is_enabled AND abs(price) < double('infinity'), price, NULL)")


def is_free() -> Column:
    """Return whether a seat is free, or null if its status is null."""
    return col("seat_status_id") == FREE


def seat_name() -> Column:
    """Concatenate a seat's row and number, as in ``A13``. The result is null if either is null."""
    return concat("seat_row", "seat_number").alias("seat_name")


def build_seat_bitsets(
    seat_polls: DataFrame, keys: Sequence[str], **conditions: Column
) -> DataFrame:
    """Pack the distinct seats that match each named condition into bitset words, per key."""
    return pack(seat_polls, [*keys, "section_id"], "seat_id", conditions)


def count_distinct_seats(
    seat_polls: DataFrame, keys: Sequence[str], **conditions: Column
) -> DataFrame:
    """Return the exact distinct count of seats that match each named condition, per key."""
    bitsets = build_seat_bitsets(seat_polls, keys, **conditions)
    return bitsets.groupBy(*keys).agg(
        *[set_size(name).alias(name) for name in conditions]
    )


def get_lowest_offers(prices: DataFrame) -> DataFrame:
    """Return the lowest offer per poll and zone as ``price``, which is null if there is none."""
    return prices.groupBy(*POLL_ZONE_KEY).agg(F.min(offer_price()).alias("price"))


def join_zones(seats: DataFrame, zones: DataFrame, how: str = "inner") -> DataFrame:
    """Join seats to a DataFrame that has one row per poll and zone."""
    return join_lookup(seats, zones, POLL_ZONE_KEY, how)


def with_offer(seats: DataFrame, prices: DataFrame, how: str = "inner") -> DataFrame:
    """Join seats to the lowest offer for their poll and zone, added as ``price``."""
    return join_zones(
        seats, get_lowest_offers(prices.where(offer_price().isNotNull())), how
    )


def get_latest_polls(seat_polls: DataFrame) -> DataFrame:
    """Return the latest poll for each performance."""
    return seat_polls.groupBy("performance_id").agg(
        F.max("polled_at").alias("polled_at")
    )


def filter_by_polls(df: DataFrame, polls: DataFrame) -> DataFrame:
    """Keep the rows that belong to `polls`, which must be distinct."""
    return join_lookup(df, polls, POLL_KEY, "left_semi")
