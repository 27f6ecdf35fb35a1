"""Helpers for detecting hot keys and for increasing parallelism on small inputs."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

# Well above the row count of a typical poll or a typical seat's history.
HOT_KEY_ROWS = 20_000

# Keys are counted in this many hash buckets, which bounds the data shuffled and collected.
_BUCKETS = 4096


def hot_rows(
    rows: DataFrame,
    keys: Sequence[str],
    limit: int = HOT_KEY_ROWS,
    weight: str | None = None,
) -> Column | None:
    """Return a predicate matching the rows of hot keys, or None if there are none.

    A key is hot if its bucket exceeds twice the average size by more than `limit` rows. The
    predicate only selects a row's execution plan, never whether the row is in the result. For
    pre-aggregated input, `weight` names the column holding the row counts.
    """
    bucket = pmod(xxhash64(*keys), _BUCKETS)
    bucket_sizes = dict(rows.groupBy(bucket).agg(F.sum(weight or lit(1))).collect())
    threshold = 2 * sum(bucket_sizes.values()) / _BUCKETS + limit
    hot_buckets = sorted(
        bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
    )
    return bucket.isin(hot_buckets) if hot_buckets else None


def drop_nearby_repeats(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key within each Arrow batch, keeping the first row, without a shuffle.

    Streaming ``dropDuplicates`` does no map-side aggregation, so it would send every duplicate of a
    hot key to the single task that holds its state.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def get_shuffle_partition_count(rows: DataFrame) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    spark = rows.sparkSession
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition round-robin or by keys, ahead of work that is expensive for its input size."""
    return rows.repartition(get_shuffle_partition_count(rows), *keys)
