"""Parsers that convert JSON documents written by earlier runs into DataFrames.

Only the latest version of each document is used. If it cannot be parsed, it produces no rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    explode,
    map_entries,
    posexplode,
    struct,
    transform,
    when,
)

from houselights.functions.text import whole_number
from houselights.functions.typed_json import (
    OBJECT,
    TEXT_ARRAY,
    TEXT_OBJECT,
    JsonType,
    Members,
    from_document,
    typed,
    with_document,
)
from houselights.operators.keyed import latest_per_key

_DOCUMENT_KEY = ["venue_id", "doc_name"]


def get_latest_documents(documents: DataFrame) -> DataFrame:
    """Return the latest version of each venue's documents, parsed into ``document``."""
    return with_document(
        latest_per_key(documents, _DOCUMENT_KEY, "written_at", "doc_id"), "body"
    )


def parse_named_document(
    documents: DataFrame, name: str, content_type: JsonType
) -> DataFrame:
    """Parse each venue's named document into ``content``, which is null if parsing fails."""
    latest_documents = get_latest_documents(documents.where(col("doc_name") == name))
    return latest_documents.select(
        "venue_id", from_document("", content_type).alias("content")
    )


def _distinct_texts(documents: DataFrame, name: str) -> DataFrame:
    exploded_values = posexplode(array_distinct(array_compact("content")))
    return parse_named_document(documents, name, TEXT_ARRAY).select(
        "venue_id", exploded_values
    )


def parse_palettes(documents: DataFrame) -> DataFrame:
    """Return the distinct colours in each venue's palette, with their ``palette_no``."""
    return _distinct_texts(documents, "palette").toDF(
        "venue_id", "palette_no", "colour"
    )


def missing_casts(documents: DataFrame) -> DataFrame:
    """Return each venue's distinct performances that are recorded as having no cast."""
    return _distinct_texts(documents, "missing_casts").selectExpr(
        "venue_id", "col AS performance_id"
    )


def title_colours(documents: DataFrame) -> DataFrame:
    """Return the colour assigned to each title at each venue."""
    colours = parse_named_document(documents, "title_colours", TEXT_OBJECT)
    return colours.select("venue_id", explode("content").alias("title", "colour"))


def soonest_lists(documents: DataFrame) -> DataFrame:
    """Return each venue's soonest performances, numbered from 0 in numeric key order."""
    entries = transform(
        map_entries("content"),
        lambda entry: struct(
            whole_number(entry["key"]).alias("place"), entry.alias("entry")
        ),
    )
    valid_entries_sql = "filter(entries, item -> item.place IS NOT NULL AND item.entry.value IS NOT NULL)"
    return (
        parse_named_document(documents, "soonest", TEXT_OBJECT)
        .withColumn("entries", entries)
        .selectExpr(
            "venue_id", f"posexplode(sort_array({valid_entries_sql}).entry.value)"
        )
        .toDF("venue_id", "position_no", "performance_id")
    )


def snapshot_rows(documents: DataFrame, schema: Members) -> DataFrame:
    """Pivot column-oriented snapshots, ``{"data": {column: {row key: value}}}``, into typed rows.

    The schema maps each output column to a snapshot column and its member type. There is one row
    per document and ``row_key`` found in any column. Cells are regrouped by a shuffle, because
    looking up each row in each column would take quadratic time on a large snapshot.
    """
    cells = (
        get_latest_documents(documents)
        .select(
            *_DOCUMENT_KEY,
            explode(from_document("data", OBJECT)).alias("column", "cells"),
        )
        .select(
            *_DOCUMENT_KEY,
            "column",
            explode(typed("cells", OBJECT)).alias("row_key", "cell"),
        )
    )
    typed_columns = {
        name: when(col("column") == column, typed("cell", cell_type))
        for name, (column, cell_type) in schema.items()
    }
    grouped_cells = cells.withColumns(typed_columns).groupBy(*_DOCUMENT_KEY, "row_key")
    return grouped_cells.agg(*[F.max(name).alias(name) for name in schema])
