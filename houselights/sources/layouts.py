"""Partitioning schemes for stored tables.

Venue and performance IDs have unbounded cardinality, so large tables are not partitioned by them
directly. These keys bound the partition count and co-locate rows that are updated together.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, trunc

from houselights.functions.times import local_date
from houselights.functions.urls import encode_folder_name


class DerivedPartitionColumn(NamedTuple):
    """A partition column that is computed from other columns and hidden from readers."""

    name: str
    type: str
    value: Callable[[], Column]


# Performances that are on sale together have adjacent IDs. Bucketing by ID range lets updates
# skip the buckets of past seasons.
PERFORMANCE_BUCKET = DerivedPartitionColumn(
    "performance_bucket",
    "int",
    lambda: expr("pmod(hash(try_cast(performance_id AS BIGINT) div 4096), 1024)"),
)

# Tables grow as venues are added. Consecutive IDs share a bucket, so small stores have few buckets.
VENUE_BUCKET = DerivedPartitionColumn(
    "venue_bucket", "int", lambda: expr("int(pmod(venue_id div 8, 1024))")
)

# New events fall in upcoming quarters, so historical partitions are never rewritten.
START_QUARTER = DerivedPartitionColumn(
    "quarter", "date", lambda: trunc(local_date("starts_utc"), "quarter")
)

LOCATION = DerivedPartitionColumn(
    "location", "string", lambda: encode_folder_name("location_name")
)


def partition_by_day(time_col: str) -> DerivedPartitionColumn:
    """Partition by the date of a timestamp column."""
    return DerivedPartitionColumn("day", "date", lambda: col(time_col).cast("date"))


def partition_by_quarter(time_col: str) -> DerivedPartitionColumn:
    """Partition by a date or timestamp column truncated to the start of its quarter."""
    return DerivedPartitionColumn(
        "quarter", "date", lambda: trunc(col(time_col).cast("date"), "quarter")
    )
