"""Parse partition keys from the file paths of the landed productions table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, split, substring_index

from houselights.functions.text import DIGITS, matches
from houselights.functions.times import parse_date, parse_folder_time, parse_time
from houselights.functions.urls import percent_decode

_VALID_PATH_PATTERN = (
    f"title=[^/]*/productionId={DIGITS}/date=[^/]*/time=[^/]*/performanceId=[^/]*/[^/]*"
)

# Maps each partition key in the path, outermost first, to its output column.
_PARTITION_COLUMN_MAP = {
    "title": "title",
    "productionId": "production_id",
    "date": "date_text",
    "time": "time_text",
    "performanceId": "performance_id",
}


def with_partition_values(productions_df: DataFrame) -> DataFrame:
    """Keep rows with a valid path and add the raw partition values as columns."""
    value_exprs = [
        f"substring(get(folders, {depth}), {len(partition_key) + 2}) AS {column}"
        for depth, (partition_key, column) in enumerate(_PARTITION_COLUMN_MAP.items())
    ]
    valid_df = productions_df.where(matches("file_path", _VALID_PATH_PATTERN))
    return valid_df.withColumn("folders", split("file_path", "/")).selectExpr(
        *valid_df.columns, *value_exprs
    )


def with_partition_keys(productions_df: DataFrame) -> DataFrame:
    """Keep rows with a valid path and add the decoded, typed partition keys as columns."""
    encoded_cols = ("title", "date_text", "time_text", "performance_id")
    return (
        with_partition_values(productions_df)
        .withColumns({column: percent_decode(column) for column in encoded_cols})
        .withColumns(
            {
                "production_id": col("production_id").try_cast("bigint"),
                "local_date": parse_date("date_text"),
                "local_time": coalesce(
                    parse_folder_time("time_text"), parse_time("time_text")
                ),
            }
        )
        .drop("date_text", "time_text")
    )


def read_partition_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Read the keys of a partitioned productions folder. Files are listed but never opened."""
    files_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    relative_path = substring_index("path", "/", -len(_PARTITION_COLUMN_MAP) - 1)
    return with_partition_keys(files_df.select(relative_path.alias("file_path")))
