"""Date and time expressions that are independent of the Spark session time zone.

Instants are represented as integer epoch seconds, and local times are returned as `timestamp_ntz`.
Neither depends on `spark.sql.session.timeZone`, so no job has to change the caller's session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
WEEK_SECONDS = 7 * DAY_SECONDS
MICROS = 1_000_000

# Timestamp format of the exports, usually followed by " UTC".
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
EVENT_TIME_PATTERN = r"\A\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d( UTC)?\z"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def floor_div(value: Column | str, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function(
        "div", _to_column(value) - F.pmod(value, F.lit(divisor)), F.lit(divisor)
    )


def parse_event_second(text: Column | str = "event_time") -> Column:
    """Parse an export's UTC timestamp to epoch seconds; null if the format or date is invalid."""
    text = _to_column(text)
    utc = F.substring(text, 1, 19).try_cast("timestamp_ntz")
    return F.when(text.rlike(EVENT_TIME_PATTERN), to_epoch_seconds(utc))


def to_epoch_seconds(timestamp: Column | str) -> Column:
    """Invert `to_timestamp_ntz` for a whole-second `timestamp_ntz`, such as a stored timestamp."""
    return F.unix_timestamp(timestamp)


def epoch_micros(utc: Column | str) -> Column:
    """Convert a UTC `timestamp_ntz` to epoch microseconds."""
    # `timestamp_diff` would use the session time zone, where the time may fall in a DST gap.
    return ((_to_column(utc) - _epoch()).cast("decimal(20, 6)") * MICROS).cast("long")


def epoch_second(utc: Column | str) -> Column:
    """Convert a UTC `timestamp_ntz` to epoch seconds, rounding down."""
    return floor_div(epoch_micros(utc), MICROS)


def to_timestamp_ntz(seconds: Column | str) -> Column:
    """Convert seconds since 1970-01-01 00:00:00 to a `timestamp_ntz`."""
    # With a format, Spark changes only the type; a cast would apply the session time zone.
    return F.to_timestamp_ntz(F.timestamp_seconds(seconds), F.lit(EVENT_TIME_FORMAT))


def local_second(seconds: Column | str, zone: str) -> Column:
    """Shift epoch seconds by the UTC offset of `zone` at that instant."""
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(seconds), zone))


def local_time(seconds: Column | str, zone: str) -> Column:
    """Convert epoch seconds to the local timestamp in `zone`."""
    return to_timestamp_ntz(local_second(seconds, zone))


def local_date(seconds: Column | str, zone: str) -> Column:
    """Convert epoch seconds to the local date in `zone`."""
    return F.date_from_unix_date(
        F.floor(local_second(seconds, zone) / DAY_SECONDS).cast("int")
    )


def day_key(seconds: Column | str, zone: str) -> Column:
    """Return the local date as a `yyyy-MM-dd` string, used as the day partition value."""
    return local_date(seconds, zone).cast("string")


def day_start_second(day: Column | str, zone: str) -> Column:
    """Return the start of a calendar day in `zone` as epoch seconds."""
    midnight = F.timestamp_seconds(F.unix_date(day).cast("long") * DAY_SECONDS)
    return F.unix_seconds(F.to_utc_timestamp(midnight, zone))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date, day key or local timestamp."""
    return F.trunc(_to_column(day).cast("date"), "week")


def local_week(seconds: Column | str, zone: str) -> Column:
    """Convert epoch seconds to the week start date (Monday) in `zone`."""
    return week_start(local_date(seconds, zone))


def format_compact_timestamp(timestamp: Column | str) -> Column:
    """Format a local timestamp as `yyyyMMddHHmmss`.

    Built from the individual fields, because `date_format` would interpret the timestamp in the
    session time zone and shift it by an hour if it falls in a DST gap.
    """
    day = _to_column(timestamp).cast("date")
    digits = F.year(day).cast("long")
    for field in (
        F.month(day),
        F.day(day),
        F.hour(timestamp),
        F.minute(timestamp),
        F.second(timestamp),
    ):
        digits = digits * 100 + field
    return F.lpad(digits.cast("string"), 14, "0")
