"""Jobs that read snapshots and export colours from documents stored by earlier runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, substr

from houselights.functions.times import from_epoch_millis
from houselights.functions.typed_json import (
    BOOLEAN,
    INTEGER,
    TEXT,
    TEXT_OBJECT,
    TEXT_OR_INTEGER,
)
from houselights.sources.documents import parse_named_document, snapshot_rows
from houselights.sources.json_files import read_objects, write_objects
from houselights.sources.workspace import Workspace

SEEN_CASTS_COLLECTION = "seen_casts/"

# Maps each seen-cast column to its source field and type in a snapshot document.
_SEEN_CAST_SCHEMA = {
    "artist_name": ("name", TEXT),
    "role_name": ("role", TEXT),
    "title": ("title", TEXT),
    "performance_id": ("performance_id", TEXT_OR_INTEGER),
    "starts_utc": ("timestamp", INTEGER),
    "is_replacing": ("is_replacing", BOOLEAN),
}


def parse_seen_cast_documents(documents: DataFrame) -> DataFrame:
    """Parse the latest version of each document in the seen-casts collection into rows."""
    collection = documents.where(col("doc_name").startswith(SEEN_CASTS_COLLECTION))
    return (
        snapshot_rows(collection, _SEEN_CAST_SCHEMA)
        .withColumn("doc_key", substr("doc_name", lit(len(SEEN_CASTS_COLLECTION) + 1)))
        .withColumn("starts_utc", from_epoch_millis("starts_utc"))
        .select("venue_id", "doc_key", "row_key", *_SEEN_CAST_SCHEMA)
    )


def snapshot_collection_read(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Read all viewers' snapshots of seen casts into one typed table, keyed by document and row."""
    return parse_seen_cast_documents(
        Workspace(spark, data_dir, **settings).landed("store_documents")
    )


def colour_documents_export(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Export each venue's landed title colours as a JSON file, then read the files back."""
    work = Workspace(spark, data_dir, **settings)
    path = work.path("title_colour_files")
    write_objects(
        parse_named_document(
            work.landed("store_documents"), "title_colours", TEXT_OBJECT
        ),
        path,
    )
    return read_objects(spark, path).select(
        "venue_id", explode("content").alias("title", "colour")
    )
