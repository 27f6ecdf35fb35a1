"""Repartition once, so that several joins and a partitioned write can run in the same task.

Spark shuffles both sides of a join by all join keys, so each join on different keys reshuffles a
large table. It skips the shuffle if both sides are co-partitioned by a partition ID that is one of
the join keys. Only the small sides then have to be shuffled to the partitions that need them.
"""

from collections.abc import Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, get, lit, pmod

from houselights.operators.joins import join_lookup

PARTITION_COL = "part_no"

# A task buffers its partition once per join, so this is smaller than a typical shuffle partition.
PART_ROWS = 200_000


def _literal_array_get(values: Sequence[int], index: Column) -> Column:
    return get(expr(f"array({', '.join(f'{value}L' for value in values)})"), index)


class BalancedPartitioner:
    """Splits rows into partitions of similar size, keeping each bucket in few partitions.

    The buckets are concatenated and split into equal ranges, so small buckets share a partition and
    large ones span many. Bucket sizes only affect which partition a row is assigned to.

    Args:
        row_counts: The row ``count`` for the values that `bucket` and `row_hash` are computed from.
        bucket: A zero-based bucket ID with a small, fixed range. One size per bucket is collected.
        row_hash: A hash that positions a row within its bucket. Rows that share it are co-located.
    """

    def __init__(self, row_counts: DataFrame, bucket: Column, row_hash: Column):
        counts = dict(row_counts.groupBy(bucket).agg(F.sum("count")).collect())
        sizes = [
            counts.get(bucket_id, 1) for bucket_id in range(max(counts, default=0) + 1)
        ]
        *offsets, total_rows = accumulate(sizes, initial=0)
        num_cores = row_counts.sparkSession.sparkContext.defaultParallelism
        self._counted = row_counts
        self._count = max(ceil(total_rows / PART_ROWS), 2 * num_cores)
        # Other tables may have rows in buckets beyond the last one that was counted.
        index = bucket % len(sizes)
        position = _literal_array_get(offsets, index) + pmod(
            row_hash, _literal_array_get(sizes, index)
        )
        # A nullable partition ID would be evaluated twice, since joins filter out null keys first.
        self._number = coalesce(
            (position / ceil(total_rows / self._count)).cast("int"), lit(0)
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Add the ``part_no`` column and repartition by it."""
        return df.withColumn(PARTITION_COL, self._number).repartitionById(
            self._count, PARTITION_COL
        )

    def share(self, lookup: DataFrame, key: str) -> DataFrame:
        """Replicate each lookup row to the partitions in which its `key` value was counted."""
        key_partitions = self._counted.select(
            key, self._number.alias(PARTITION_COL)
        ).distinct()
        return join_lookup(key_partitions, lookup, [key]).repartitionById(
            self._count, PARTITION_COL
        )
