"""URL percent decoding, form decoding, and an encoding that is safe in folder names."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    concat,
    contains,
    length,
    lit,
    regexp_replace,
    replace,
    sha2,
    url_decode,
    url_encode,
    when,
)

from houselights.functions.text import ColumnOrName, as_column

_BROKEN_ESCAPE = "%(?![0-9A-Fa-f]{2})"
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}"

# File systems limit names to 255 bytes, and Spark lengthens a name by escaping each ``%`` again.
_MAX_FOLDER_NAME_LENGTH = 120

# Spark decodes invalid bytes to U+FFFD. To distinguish those from a U+FFFD in the input, the
# validity check decodes a copy with existing U+FFFD characters masked.
_FORM_DECODE = rf"""
    CREATE OR REPLACE TEMPORARY FUNCTION form_decode(encoded STRING) RETURNS STRING
    RETURN CASE
        WHEN encoded RLIKE '{_BROKEN_ESCAPE}' THEN encoded
        WHEN try_url_decode(regexp_replace(encoded, '(?i)%EF%BF%BD|{_REPLACEMENT}', '_'))
            LIKE '%{_REPLACEMENT}%' THEN encoded
        ELSE try_url_decode(encoded)
    END
"""


def percent_decode(text: ColumnOrName) -> Column:
    """Percent-decode once, preserving ``+`` and malformed escapes. Invalid bytes become U+FFFD."""
    escaped = regexp_replace(text, _BROKEN_ESCAPE, "%25")
    decoded = url_decode(replace(escaped, lit("+"), lit("%2B")))
    return when(contains(text, lit("%")), decoded).otherwise(as_column(text))


def register_form_decode(spark: SparkSession) -> None:
    """Make ``form_decode(text)`` callable from SQL.

    It turns ``+`` into a space and resolves percent escapes, but leaves the whole text alone if an
    escape is broken or the bytes are not UTF-8. Being SQL itself, it is inlined into the plan.
    """
    spark.sql(_FORM_DECODE)


def encode_folder_name(text: ColumnOrName) -> Column:
    """Encode text as a unique folder name that is safe on any file system.

    Underscores are escaped too, so that no value collides with the placeholder name for null. Names
    that would be too long fall back to a SHA-256 digest of the text.
    """
    encoded = replace(url_encode(text), lit("_"), lit("%5F"))
    digest = concat(lit("sha_"), sha2(text, 256))
    return when(length(encoded) <= _MAX_FOLDER_NAME_LENGTH, encoded).otherwise(digest)
