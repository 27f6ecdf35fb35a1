"""Enrich polled seats with their zone, map position and lowest price.

A zone has many price rows and may be listed under several names, and a seat may have several
marks. Joining first and deduplicating afterwards would fan out the largest table. Instead, each
side is pre-aggregated to one row per join key, so the joins never increase the seat row count.

There are few known zone names, so a set of them is encoded as a bitmask, with bits assigned in sort
order. A seat's zone name is the lowest bit set in both its zone's mask and its marks' mask.
"""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_list,
    expr,
    isnull,
    lit,
    map_from_entries,
    struct,
    when,
)

from houselights.functions.text import lookup, replace_values
from houselights.operators.bitsets import set_size
from houselights.operators.joins import join_lookup, present_in
from houselights.operators.parts import PARTITION_COL, BalancedPartitioner
from houselights.plans.seats.hall import stored_positions
from houselights.plans.seats.polls import (
    POLL_KEY,
    POLL_SEAT_KEY,
    POLL_ZONE_KEY,
    filter_by_polls,
    is_free,
    offer_price,
    build_seat_bitsets,
    seat_name,
    join_zones,
)
from houselights.plans.seats.zones import GENERAL_ZONES, ZONE_NAME_FIELD, ZONE_RANKS
from houselights.sources.derived import DerivedTable, digests
from houselights.sources.layouts import PERFORMANCE_BUCKET
from houselights.sources.workspace import Workspace

_ZONE_NAME_TO_BIT = {
    name: 1 << index for index, name in enumerate(sorted({*ZONE_RANKS, *GENERAL_ZONES}))
}
_BIT_TO_ZONE_NAME = {bit: name for name, bit in _ZONE_NAME_TO_BIT.items()}
_GENERAL_ZONE_BITMASKS = {
    general_zone: sum(
        bit
        for name, bit in _ZONE_NAME_TO_BIT.items()
        if GENERAL_ZONES.get(name, name) == general_zone
    )
    for general_zone in ZONE_RANKS
}

# Reasons for dropping a seat, mapped to SQL predicates. The first match takes precedence.
DROP_REASONS = {
    "no_price": "is_priced IS NULL",
    "no_zone": "listed_names IS NULL",
    "unknown_zone": "listed_names = 0",
    "no_position": "coalesce(listed_names & placed_names, 0) = 0",
}

_SEAT_NAME_KEY = ["venue_id", "seat_name"]


class Responses(NamedTuple):
    """The seat, price and zone listing responses that make up polls."""

    seats: DataFrame
    prices: DataFrame
    listings: DataFrame

    @classmethod
    def landed(cls, workspace: Workspace) -> "Responses":
        """Read all landed responses."""
        return cls(
            *map(workspace.landed, ("seat_polls", "zone_prices", "zone_listings"))
        )

    def of_polls(self, polls: DataFrame) -> "Responses":
        """Filter the responses to the given polls."""
        return Responses(*[filter_by_polls(df, polls) for df in self])

    def of_performances(self, performances: DataFrame) -> "Responses":
        """Filter the responses to the given performances."""
        return Responses(
            *[present_in(df, performances, ["performance_id"]) for df in self]
        )

    def of_performance(self, performance_id: int) -> "Responses":
        """Filter the responses to a single performance."""
        return Responses(
            *[df.where(col("performance_id") == performance_id) for df in self]
        )

    def where(self, condition: Column) -> "Responses":
        """Filter the responses to the polls that match `condition`."""
        return Responses(*[df.where(condition) for df in self])

    def digests(
        self, hall_tables: Sequence[DataFrame], available_statuses: Collection[int]
    ) -> DataFrame:
        """Hash each performance's responses, its venue's rows in `hall_tables` and the statuses."""
        venue_digests = digests(["venue_id"], *hall_tables).withColumnRenamed(
            "digest", "hall"
        )
        seat_digests = (
            digests(["performance_id", "venue_id"], self.seats)
            .transform(join_lookup, venue_digests, ["venue_id"], "left")
            .withColumn("available", lit(repr(sorted(set(available_statuses)))))
        )
        return digests(["performance_id"], seat_digests, self.prices, self.listings)


def derive_table_by_performance(
    workspace: Workspace,
    name: str,
    responses: Responses,
    transform: Callable[..., DataFrame],
    *extra_inputs: DataFrame,
    is_gathered: bool = False,
) -> DerivedTable:
    """Define a stored table, keyed by performance, built by applying `transform` to the responses.

    Any `extra_inputs` are filtered to the same performances and passed as additional arguments.
    """
    key_cols = ["performance_id"]

    def build(keys: DataFrame | None) -> DataFrame:
        if keys is None:
            return transform(responses, *extra_inputs)
        filtered_inputs = [present_in(df, keys, key_cols) for df in extra_inputs]
        return transform(responses.of_performances(keys), *filtered_inputs)

    return DerivedTable(
        workspace, name, key_cols, build, is_gathered, partition_by=[PERFORMANCE_BUCKET]
    )


def _summarise_polled_zones(responses: Responses) -> DataFrame:
    """Return the lowest offer and a bitmask of the known listed names for each poll and zone."""
    prices = responses.prices.select(
        *POLL_ZONE_KEY, offer_price().alias("price"), lit(True).alias("is_priced")
    )
    name_bit = coalesce(lookup(ZONE_NAME_FIELD, _ZONE_NAME_TO_BIT), lit(0))
    listings = responses.listings.select(*POLL_ZONE_KEY, name_bit.alias("name"))
    return (
        prices.unionByName(listings, allowMissingColumns=True)
        .groupBy(*POLL_ZONE_KEY)
        .agg(
            F.min("price").alias("price"),
            F.max("is_priced").alias("is_priced"),
            bit_or("name").alias("listed_names"),
        )
    )


def _pivot_positions_by_zone(positions: DataFrame) -> DataFrame:
    """For each venue and seat name, map the general zones it appears in to its position in each."""
    return (
        positions.where(col("zone_name").isin(*ZONE_RANKS))
        .groupBy("venue_id", "seat_name", "zone_name")
        .agg(F.min(struct("x", "y")).alias("place"))
        .groupBy("venue_id", "seat_name")
        .agg(
            bit_or(lookup("zone_name", _GENERAL_ZONE_BITMASKS)).alias("placed_names"),
            map_from_entries(collect_list(struct("zone_name", "place"))).alias(
                "places"
            ),
        )
    )


def _join_seats_to_zones(
    seats: DataFrame, zones: DataFrame, parts: BalancedPartitioner | None
) -> DataFrame:
    if parts is None:
        return join_zones(seats.distinct(), zones)
    return (
        parts.deal(seats)
        .distinct()
        .join(parts.deal(zones), [*POLL_ZONE_KEY, PARTITION_COL])
    )


def _join_hall(
    seats: DataFrame,
    hall_table: DataFrame,
    key: str,
    how: str,
    parts: BalancedPartitioner | None,
) -> DataFrame:
    """Join seats to a hall lookup table on venue and `key`, keeping any partitioning by `parts`."""
    if parts is None:
        return join_lookup(seats, hall_table, ["venue_id", key], how)
    return seats.join(
        parts.share(hall_table, "venue_id"), [key, "venue_id", PARTITION_COL], how
    )


def build_priced_seats(
    responses: Responses,
    positions: DataFrame,
    parts: BalancedPartitioner | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per polled seat that has price rows, a known zone and a position in that zone.

    If the polls are known not to be hot keys, pass `parts` to partition the data by poll.
    Deduplication and all joins then share one shuffle, and the output retains ``part_no``.
    `keep` lists additional seat columns to pass through.
    """
    seats = responses.seats.select(
        *POLL_SEAT_KEY, "venue_id", seat_name(), "zone_id", "seat_status_id", *keep
    )
    seats_with_zones = _join_seats_to_zones(
        seats, _summarise_polled_zones(responses), parts
    )
    return (
        _join_hall(
            seats_with_zones,
            _pivot_positions_by_zone(positions),
            "seat_name",
            "inner",
            parts,
        )
        .withColumn("names", expr("listed_names & placed_names"))
        .where("is_priced AND names > 0")
        .withColumn("zone_name", lookup(expr("names & -names"), _BIT_TO_ZONE_NAME))
        .withColumn("zone_general", replace_values("zone_name", GENERAL_ZONES))
        .selectExpr(
            *POLL_SEAT_KEY,
            "venue_id",
            "seat_name",
            "zone_name",
            "zone_general",
            "places[zone_general].x AS x",
            "places[zone_general].y AS y",
            "price",
            "seat_status_id",
            *keep,
            *([PARTITION_COL] if parts else []),
        )
    )


def with_status(
    seats: DataFrame,
    statuses: DataFrame,
    is_available: Column,
    parts: BalancedPartitioner | None = None,
) -> DataFrame:
    """Add ``status_label`` and ``is_available``. A free seat without an offer is "Not enabled"."""
    label = when(is_free() & isnull("price"), "Not enabled").otherwise(
        col("status_label")
    )
    return _join_hall(seats, statuses, "seat_status_id", "left", parts).select(
        *seats.columns,
        label.alias("status_label"),
        is_available.eqNullSafe(True).alias("is_available"),
    )


def count_dropped_seats(responses: Responses, positions: DataFrame) -> DataFrame:
    """Count the seats that :func:`build_priced_seats` keeps and drops, by poll and drop reason.

    Seats with the same zone and position bitmask have the same outcome, so they share a bitset.
    """
    seats = responses.seats.withColumn("seat_name", seat_name())
    seats_with_positions = join_lookup(
        seats, _pivot_positions_by_zone(positions), _SEAT_NAME_KEY, "left"
    )
    bitsets = build_seat_bitsets(
        seats_with_positions, [*POLL_ZONE_KEY, "placed_names"], seats=lit(True)
    )
    when_clauses = " ".join(
        f"WHEN {predicate} THEN '{reason}'"
        for reason, predicate in DROP_REASONS.items()
    )
    counts = [
        set_size(expr(f"IF(fate = '{outcome}', seats, 0)")).alias(outcome)
        for outcome in (*DROP_REASONS, "kept")
    ]
    return (
        join_zones(bitsets, _summarise_polled_zones(responses), "left")
        .withColumn("fate", expr(f"CASE {when_clauses} ELSE 'kept' END"))
        .groupBy(*POLL_KEY)
        .agg(set_size("seats").alias("seat_count"), *counts)
    )


def seat_poll_audit(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Count the seats that the seats task drops, by poll and reason."""
    workspace = Workspace(spark, data_dir, **settings)
    return count_dropped_seats(Responses.landed(workspace), stored_positions(workspace))
