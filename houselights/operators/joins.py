"""Skew-tolerant joins on same-named columns, for inputs with hot keys on the left side.

Adaptive query execution splits a skewed partition only if both sides of the join come directly
from a shuffle, and no downstream step relies on the join's partitioning. A side that was just
grouped by the join key needs no second shuffle, so a plain join leaves the hot key in one task.
Null-safe equality hashes derived expressions instead of the raw columns, which meets both
conditions at the cost of reshuffling the aggregated side. A side that Spark measures as small is
still broadcast.

Results contain the left side's columns, followed by the right side's non-key columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit


def join_nulls_equal(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a lookup table with one or a few rows per key. Null keys never match."""
    keys_not_null = " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
    return join_nulls_equal(rows, lookup.where(keys_not_null), keys, how)


def present_in(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with at least one key match in `others` (left semi join)."""
    return join_lookup(rows, others.select(*keys).distinct(), keys, "left_semi")


def absent_from(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with no key match in `others` (left anti join), including null-key rows."""
    return join_lookup(rows, others.select(*keys).distinct(), keys, "left_anti")


def with_presence(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], flag: str
) -> DataFrame:
    """Add a boolean `flag` column marking rows with a key match in `others`, without fan-out."""
    flagged_keys = others.select(*keys).distinct().withColumn(flag, lit(True))
    return join_lookup(rows, flagged_keys, keys, "left").fillna({flag: False})
