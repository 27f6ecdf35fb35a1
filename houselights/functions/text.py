"""String expressions. Invalid input returns null instead of raising an error."""

import unicodedata
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    create_map,
    format_number,
    length,
    lit,
    lower,
    octet_length,
    regexp_like,
    regexp_replace,
    substring,
    translate,
    try_element_at,
    when,
)

ColumnOrName = Column | str

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Up to 18 digits always fit a bigint.
DIGITS = "[0-9]{1,18}"

# The Latin-1 and Latin Extended letters, and their unaccented base letters.
_LATIN_LETTERS = "".join(map(chr, range(0xC0, 0x250)))
_BASE_LETTERS = "".join(
    unicodedata.normalize("NFD", letter)[0] for letter in _LATIN_LETTERS
)


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def trim(text: ColumnOrName) -> Column:
    """Strip Unicode whitespace from both ends; Spark's built-in trim only removes spaces."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Trim text and collapse each run of whitespace into a single space."""
    return regexp_replace(trim(text), f"[{WHITE_SPACE}]+", " ")


def fold(text: ColumnOrName) -> Column:
    """Lowercase text and strip accents, for case- and accent-insensitive comparison."""
    without_marks = regexp_replace(lower(text), r"\p{InCombiningDiacriticalMarks}", "")
    unaccented = translate(without_marks, _LATIN_LETTERS, _BASE_LETTERS)
    # Fast path: most text is ASCII and can skip the slow translate call.
    return when(length(text) == octet_length(text), lower(text)).otherwise(unaccented)


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire text matches. Unlike with ``$``, a trailing newline fails."""
    return regexp_like(text, lit(rf"\A(?:{pattern})\z"))


def cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    """Cast text only if it matches `pattern`, since Spark's casts are much more lenient."""
    return when(matches(text, pattern), as_column(text).try_cast(data_type))


def whole_number(text: ColumnOrName) -> Column:
    """Parse a digits-only string as a bigint."""
    return cast_if_matches(text, DIGITS, "bigint")


def parse_canonical_int(text: ColumnOrName) -> Column:
    """Parse an integer in canonical decimal form; return null for forms such as ``007``."""
    number = as_column(text).try_cast("bigint")
    return when(number.cast("string") == as_column(text), number)


def plain_decimal(text: ColumnOrName) -> Column:
    """Parse text such as ``-12.5`` as a double; reject exponents, whitespace and a bare point."""
    return cast_if_matches(text, rf"-?{DIGITS}(?:\.{DIGITS})?", "double")


def truncate(text: ColumnOrName, width: int) -> Column:
    """Truncate text longer than `width` characters and append an ellipsis."""
    truncated = concat(substring(text, 1, width), lit("..."))
    return when(length(text) > width, truncated).otherwise(as_column(text))


def lookup(key: ColumnOrName, mapping: Mapping) -> Column:
    """Look up `key` in a small mapping; return null if it is missing."""
    entries = [lit(item) for entry in mapping.items() for item in entry]
    return try_element_at(create_map(*entries), key)


def replace_values(value: ColumnOrName, mapping: Mapping) -> Column:
    """Replace values using a small mapping, leaving unmapped values unchanged."""
    return coalesce(lookup(value, mapping), value) if mapping else as_column(value)


def pounds_label(price: ColumnOrName) -> Column:
    """Format a price as whole pounds with a ``£`` prefix, never in scientific notation."""
    pounds = as_column(price).try_cast("bigint").cast("string")
    return concat(
        lit("£"), coalesce(pounds, translate(format_number(price, 0), ",", ""))
    )
