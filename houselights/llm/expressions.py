"""Helpers for operators implemented entirely as native Spark expressions."""

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    from_json,
    greatest,
    inline,
    left,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from houselights.functions.arrays import let, prefix_scan

# Number of context characters on each side of a match.
CONTEXT_CHARS = 40


def literal_rows(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Inline a small table in the plan. Unlike ``createDataFrame``, starts no Python worker."""
    parsed = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


def count_chars(text: Column, char_class: str) -> Column:
    """Count the characters in `text` that match a regex character class such as ``0-9``."""
    return F.length(regexp_replace(text, f"[^{char_class}]+", ""))


def split_with_matches(text: Column, pattern: str) -> Column:
    """Split text into leftmost regex matches and the gaps around them; null if nothing matches."""

    def with_gaps(values: Column) -> Column:
        pieces = struct(values.alias("values"), split(text, pattern).alias("gaps"))
        return when(size(values) > 0, pieces)

    return let(regexp_extract_all(text, lit(pattern), 0), with_gaps)


def located(pieces: Column) -> Column:
    """Return the matches from :func:`split_with_matches` with their offsets and context.

    Fields are ``value``, ``start`` and ``end`` (0-based code points, end exclusive), ``byte_end``,
    and the context ``before`` and ``after``, which stops at the adjacent match. Offsets are summed
    from the piece lengths, because indexing into a long string scans it from the start.
    """
    values, gaps = pieces["values"], pieces["gaps"]

    def end_offsets(length: Callable[[Column], Column]) -> Column:
        return prefix_scan(
            transform(values, lambda value, i: length(gaps[i]) + length(value))
        )

    def build_match(offset: Column, i: Column) -> Column:
        return struct(
            values[i].alias("value"),
            (offset[0] - F.length(values[i])).alias("start"),
            offset[0].alias("end"),
            offset[1].alias("byte_end"),
            right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
            left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
        )

    offsets = zip_with(
        end_offsets(F.length), end_offsets(octet_length), lambda c, b: array(c, b)
    )
    return transform(offsets, build_match)


def with_context(text: Column, matches: Column) -> Column:
    """Extend the ``before`` and ``after`` context from :func:`located` across adjacent matches."""
    # A UTF-8 character is at most four bytes, so any truncated one falls outside the context.
    n_chars = lit(CONTEXT_CHARS)
    n_bytes = 4 * CONTEXT_CHARS

    def add_context(data: Column, match: Column) -> Column:
        start = match["byte_end"] - octet_length(match["value"])
        offset = greatest(start - n_bytes, lit(0))
        before = right(
            substring(data, offset + 1, start - offset).cast("string"), n_chars
        )
        after = left(
            substring(data, match["byte_end"] + 1, n_bytes).cast("string"), n_chars
        )
        return match.withField("before", before).withField("after", after)

    # Binary values allow random access, whereas slicing a string scans it from the start.
    data = text.cast("binary")
    return let(
        data, lambda data: transform(matches, lambda match: add_context(data, match))
    )
