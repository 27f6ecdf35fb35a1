"""JSON snapshots with a sidecar schema file, for consumers that cannot read Parquet.

Rows are stored as JSON Lines, so large snapshots can be written and read in parallel. Timestamps
are stored as epoch milliseconds.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from houselights.functions.times import from_epoch_millis, to_epoch_millis
from houselights.sources.files import FileSystemClient
from houselights.sources.tables import Table

TYPES_FILE = "_column_types.json"


def _timestamp_ntz_columns(schema: StructType) -> list[str]:
    return [
        field.name for field in schema if isinstance(field.dataType, TimestampNTZType)
    ]


def _table(
    spark: SparkSession, path: str, schema: StructType, by: Sequence[str] = ()
) -> Table:
    timestamp_cols = _timestamp_ntz_columns(schema)
    encoded_fields = [
        StructField(
            field.name, LongType() if field.name in timestamp_cols else field.dataType
        )
        for field in schema
    ]
    return Table(
        spark, path, StructType(encoded_fields), partition_by=by, format="json"
    )


def write_snapshot(
    df: DataFrame, path: str, by: Sequence[str] = (), only: DataFrame | None = None
) -> None:
    """Overwrite the snapshot, partitioned by the `by` columns.

    If `only` lists partition values, replace just those partitions, clearing any with no new rows.
    """
    spark = df.sparkSession
    table = _table(spark, path, df.schema, by)
    encoded_df = df.withColumns(
        {name: to_epoch_millis(name) for name in _timestamp_ntz_columns(df.schema)}
    )
    if only is None:
        table.overwrite(encoded_df)
    else:
        table.replace(encoded_df, only)
    FileSystemClient(spark).write_text(f"{path}/{TYPES_FILE}", df.schema.json())


def has_snapshot(spark: SparkSession, path: str) -> bool:
    """Return whether a snapshot exists by checking for its schema file, which is written last."""
    return FileSystemClient(spark).exists(f"{path}/{TYPES_FILE}")


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot using the schema stored alongside it."""
    schema = StructType.fromJson(
        json.loads(FileSystemClient(spark).read_text(f"{path}/{TYPES_FILE}"))
    )
    decoded_cols = {
        name: from_epoch_millis(name) for name in _timestamp_ntz_columns(schema)
    }
    return _table(spark, path, schema).read().withColumns(decoded_cols)
