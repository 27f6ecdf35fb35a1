"""Human-readable JSON files: one string-to-string object per venue, partitioned by venue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    map_entries,
    regexp_extract,
    size,
    sort_array,
    transform,
    when,
)

from houselights.functions.typed_json import (
    TEXT_OBJECT,
    from_document,
    to_json_string,
    with_document,
)
from houselights.sources.files import FileSystemClient
from houselights.sources.tables import Table, create_empty_df

_INDENT = " " * 3
_FILE_SCHEMA = "venue_id bigint, value string"


def write_objects(df: DataFrame, path: str) -> None:
    """Write each venue's ``content`` map as indented JSON with sorted keys. Null becomes ``{}``."""
    lines = transform(
        sort_array(map_entries("content")),
        lambda entry: concat(
            lit(_INDENT),
            to_json_string(entry["key"]),
            lit(": "),
            to_json_string(entry["value"]),
        ),
    )
    json_text = concat(lit("{\n"), array_join(lines, ",\n"), lit("\n}"))
    json_df = df.withColumn(
        "value", when(size("content") > 0, json_text).otherwise("{}")
    )
    Table(df.sparkSession, path, _FILE_SCHEMA, ["venue_id"], "text").overwrite(json_df)


def read_objects(spark: SparkSession, path: str) -> DataFrame:
    """Read each venue's object into a ``content`` map. Missing files or folders give no entries."""
    if FileSystemClient(spark).exists(path):
        venue_id = regexp_extract(
            "_metadata.file_path", r"/venue_id=(-?[0-9]+)/[^/]*\z", 1
        )
        raw_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
        files_df = raw_df.withColumn("venue_id", venue_id.try_cast("bigint"))
    else:
        files_df = create_empty_df(spark, _FILE_SCHEMA)
    parsed_df = with_document(files_df, "value")
    return parsed_df.select("venue_id", from_document("", TEXT_OBJECT).alias("content"))
