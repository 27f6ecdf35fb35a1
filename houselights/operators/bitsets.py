"""Exact sets of integer ids, stored as bitsets of 64-bit words.

A distinct count normally shuffles every id. Nearby ids, such as the seat ids of a hall, share a
word, so each task can merge them before the shuffle. Merging is idempotent, so it also removes
duplicates. Sparse ids simply take one word each.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, expr, shiftright, when

from houselights.functions.text import ColumnOrName

WORD_COL = "word_no"


def pack(
    df: DataFrame, keys: Sequence[str], id_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Pack ids into one row per key and ``word_no``, with a bitset column per named condition.

    Each bitset contains the `id_col` values of the rows that satisfy its condition.
    """
    bit = expr(f"shiftleft(1L, int({id_col} & 63))")
    words = [
        bit_or(when(condition, bit).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    return df.groupBy(*keys, shiftright(id_col, 6).alias(WORD_COL)).agg(*words)


def merge(packed: DataFrame, bitset_col: str) -> DataFrame:
    """Merge `bitset_col` with a bitwise OR, grouping by all other columns."""
    return packed.groupBy(*packed.drop(bitset_col).columns).agg(
        bit_or(bitset_col).alias(bitset_col)
    )


def unpack(packed: DataFrame, bitset_col: str, id_col: str) -> DataFrame:
    """Explode a bitset from :func:`pack` into one row per id."""
    set_bits = f"filter(sequence(0, 63), bit -> getbit({bitset_col}, bit) = 1)"
    exploded_ids = expr(
        f"explode(transform({set_bits}, bit -> shiftleft({WORD_COL}, 6) + bit))"
    )
    return packed.withColumn(id_col, exploded_ids).drop(bitset_col, WORD_COL)


def set_size(bitset_col: ColumnOrName) -> Column:
    """Return an aggregate expression that counts the ids in a bitset across packed rows."""
    return F.sum(bit_count(bitset_col))
