"""Date and time expressions.

Timestamps are ``timestamp_ntz`` values in UTC. Nothing here depends on the session time zone,
which is why times are formatted by slicing strings: ``date_format`` converts through that zone
and would shift times that fall in its daylight saving gap.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    convert_timezone,
    date_format,
    expr,
    floor,
    lit,
    pmod,
    regexp_replace,
    substring,
    timestamp_add,
    trunc,
    try_multiply,
    unix_micros,
    when,
)

from houselights.domain import LOCAL_ZONE
from houselights.functions.text import ColumnOrName, as_column, cast_if_matches, matches

EPOCH = datetime(1970, 1, 1)

_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_MINUTE = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIME = f"{_MINUTE}:[0-5][0-9]"
_OFFSET = "(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"


def instant(moment: datetime) -> Column:
    """Convert a naive UTC datetime to a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat(' ')}'")


def datetime_to_epoch_micros(moment: datetime) -> int:
    """Convert a naive UTC datetime to epoch microseconds."""
    return (moment - EPOCH) // timedelta(microseconds=1)


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp."""
    return timestamp_add("MICROSECOND", micros, instant(EPOCH))


def from_epoch_millis(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp; return null outside the years 1 to 9999."""
    millis = as_column(millis)
    min_millis, max_millis = (
        datetime_to_epoch_micros(dt) // 1000 for dt in (datetime.min, datetime.max)
    )
    return from_epoch_micros(
        when(millis.between(min_millis, max_millis), millis) * 1000
    )


def from_epoch_nanos(nanos: ColumnOrName, round_to_micros: int = 1) -> Column:
    """Convert epoch nanoseconds to a timestamp, with exact half-up rounding.

    Only the remainder uses floating point, which would lose precision on the full epoch value.
    """
    step_nanos = round_to_micros * 1000
    quotient = call_function("div", nanos, lit(step_nanos))
    carry = floor((as_column(nanos) % step_nanos + step_nanos // 2) / step_nanos)
    return from_epoch_micros((quotient + carry) * round_to_micros)


def to_epoch_micros(moment: ColumnOrName) -> Column:
    """Convert a timestamp to epoch microseconds."""
    elapsed = as_column(moment) - instant(EPOCH)
    return call_function("div", elapsed, expr("INTERVAL '0.000001' SECOND"))


def to_epoch_millis(moment: ColumnOrName) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding down."""
    micros = to_epoch_micros(moment)
    return call_function("div", micros - pmod(micros, 1000), lit(1000))


def to_epoch_nanos(moment: ColumnOrName) -> Column:
    """Convert a timestamp to epoch nanoseconds; return null on overflow (e.g. after 2262)."""
    return try_multiply(to_epoch_micros(moment), lit(1000))


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or an offset to UTC; return null if invalid."""
    with_seconds = regexp_replace(text, f"(T{_MINUTE})(?=[Z+-])", "$1:00")
    zoned = cast_if_matches(
        with_seconds, rf"{_DATE}T{_TIME}(?:\.[0-9]+)?{_OFFSET}", "timestamp_ltz"
    )
    return from_epoch_micros(unix_micros(zoned))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd`` date; return null if invalid."""
    return cast_if_matches(text, _DATE, "date")


def parse_time(text: ColumnOrName) -> Column:
    """Return the text if it is a valid ``HH:mm:ss`` time, otherwise null."""
    return when(matches(text, _TIME), as_column(text))


def parse_folder_time(text: ColumnOrName) -> Column:
    """Extract ``HH:mm:ss`` from a valid time in the folder name format, ``HH:mm:ss.000000``."""
    return when(matches(text, rf"{_TIME}\.000000"), substring(text, 1, 8))


def to_local(moment: ColumnOrName) -> Column:
    """Convert a UTC timestamp to the venues' local time zone."""
    return convert_timezone(lit("UTC"), lit(LOCAL_ZONE), moment)


def local_date(moment: ColumnOrName) -> Column:
    """Return the local date of a UTC timestamp."""
    return to_local(moment).cast("date")


def local_time(moment: ColumnOrName) -> Column:
    """Return the local time of day of a UTC timestamp, as ``HH:mm:ss``."""
    return time_text(to_local(moment))


def local_month(moment: ColumnOrName) -> Column:
    """Return the first day of the local month of a UTC timestamp."""
    return trunc(local_date(moment), "month")


def local_midnight(day: ColumnOrName) -> Column:
    """Return the UTC timestamp at which a local date begins."""
    return convert_timezone(
        lit(LOCAL_ZONE), lit("UTC"), as_column(day).cast("timestamp_ntz")
    )


def add_hours(moment: ColumnOrName, hours: int) -> Column:
    """Add a number of elapsed hours to a timestamp."""
    return timestamp_add("HOUR", lit(hours), moment)


def hour_start(moment: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = as_column(moment).cast("date").cast("timestamp_ntz")
    return timestamp_add("HOUR", F.hour(moment), midnight)


def time_text(clock: ColumnOrName) -> Column:
    """Format a timestamp as ``HH:mm:ss``."""
    return substring(as_column(clock).cast("string"), 12, 8)


def format_minute(clock: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm``."""
    return substring(as_column(clock).cast("string"), 1, 16)


def twelve_hour_text(clock: ColumnOrName) -> Column:
    """Format a timestamp as a 12-hour time, such as ``7:30PM``."""
    hour = F.hour(clock)
    am_pm = when(hour < 12, "AM").otherwise("PM")
    return concat(
        ((hour + 11) % 12 + 1).cast("string"), substring(time_text(clock), 3, 3), am_pm
    )


def date_label(day: ColumnOrName, pattern: str) -> Column:
    """Format a date, or the date part of a timestamp, in English using `pattern`."""
    return date_format(as_column(day).cast("date"), pattern)
