"""Mergeable quantile sketches (DDSketch), stored as DataFrames of logarithmic bucket counts.

Quantiles have a relative error of at most one percent. Merging sums the bucket counts and is
lossless, so results are independent of partitioning and merge order. Values from a millionth to a
trillion need about 2,000 buckets, regardless of row count.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, isnotnull, lit, log, when

RELATIVE_ERROR = 0.01

# Values at or below this threshold are treated as zero and assigned to bucket 0.
_ZERO_THRESHOLD = 1e-6
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch per key as ``bucket`` and ``count`` rows. Values must be non-negative."""
    bucket = ceil(
        log(greatest(value_col, lit(_ZERO_THRESHOLD)) / _ZERO_THRESHOLD)
        / math.log(_BUCKET_GROWTH_FACTOR)
    )
    return df.where(isnotnull(value_col)).groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches from finer-grained keys or multiple batches into one sketch per key."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each key's ``count`` and an approximate quantile column per entry in `probabilities`.

    A quantile is the smallest value whose cumulative fraction of the count reaches the probability.
    """
    cumulative_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("bucket"))
    total = F.sum("count").over(Window.partitionBy(*keys))
    midpoint = (
        _ZERO_THRESHOLD
        * (1 - RELATIVE_ERROR)
        * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket")
    )
    value = when(col("bucket") > 0, midpoint).otherwise(0.0)
    quantile_cols = [
        F.min(when(col("share") >= p, value)).alias(name)
        for name, p in probabilities.items()
    ]
    cdf = sketches.withColumn("share", cumulative_count / total)
    return cdf.groupBy(*keys).agg(F.sum("count").alias("count"), *quantile_cols)
