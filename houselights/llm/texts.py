"""Helpers for applying a Python function to whole texts in Arrow batches."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from houselights.functions.text import ColumnOrName


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def encode_utf8(text: ColumnOrName) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def apply_text_udf(
    func: Callable, return_type: str, text: ColumnOrName, *extra_cols: Column
) -> Column:
    """Apply `func` as an Arrow UDF to each text's UTF-8 bytes and the values of `extra_cols`.

    Bytes need no decoding, and their ``split`` and ``lower`` are ASCII-only, so word splitting
    doesn't depend on the Unicode version. Texts are converted from Arrow one at a time to keep
    memory usage flat.
    """
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        rows = ([value.as_py() for value in row] for row in zip(*columns))
        return pa.array([func(*row) for row in rows], arrow_type)

    return arrow_udf(process_batch, data_type)(encode_utf8(text), *extra_cols)
