"""Date and time expressions that always use UTC, regardless of the session or system time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwise.functions.text import matches

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Message timestamps use the format yyyy-MM-dd HH:mm:ss. Year 0000 is not a valid calendar year.
_WIRE_TIMESTAMP_PATTERN = (
    "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
)


def parse_epoch_seconds(text: Column) -> Column:
    """Parse 1 to 10 digits as epoch seconds. Longer values, such as epoch milliseconds, return null."""
    return F.timestamp_seconds(
        F.when(matches(text, "[0-9]{1,10}"), text.try_cast("bigint"))
    )


def from_wire_time(text: Column) -> Column:
    """Parse a wire-format timestamp. Return null unless it matches the format exactly and is a valid datetime."""
    return F.when(
        matches(text, _WIRE_TIMESTAMP_PATTERN),
        F.concat(text, F.lit("Z")).try_cast("timestamp_ltz"),
    )


def extract_wire_timestamps(text: Column) -> Column:
    """Extract all wire-format timestamps from the text. Invalid datetimes become null elements."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(_WIRE_TIMESTAMP_PATTERN), 0), from_wire_time
    )


def format_wire_timestamp(instant: Column) -> Column:
    """Format a timestamp in the wire format, with second precision."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(instant), epoch).cast("string")


def period_number(instant: Column, period_seconds: int) -> Column:
    """Return the index of the timestamp's fixed-length period, counted from the Unix epoch; negative before 1970."""
    return F.floor(F.unix_seconds(instant) / period_seconds)


def period_start(instant: Column, period_seconds: int) -> Column:
    """Round a timestamp down to the start of its fixed-length period."""
    return F.timestamp_seconds(period_number(instant, period_seconds) * period_seconds)


def utc_day(instant: Column) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(period_number(instant, DAY).cast("int"))


def calendar_period_start(instant: Column, unit: str) -> Column:
    """Return the first day of the timestamp's ``week``, ``month``, ``quarter`` or ``year``."""
    return F.trunc(utc_day(instant), unit)


def daily_index_name(prefix: str, instant: Column) -> Column:
    """Build a daily index name, such as ``predictions-2024.07.01``."""
    return F.concat(
        F.lit(f"{prefix}-"), F.translate(utc_day(instant).cast("string"), "-", ".")
    )
