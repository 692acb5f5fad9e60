"""UTC date and time functions, independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Options for CSV and JSON files, whose default format truncates timestamps to milliseconds.
EXACT_TIMESTAMP_OPTIONS = {"timestampFormat": ISO_FORMAT + "XXX", "timeZone": "UTC"}

_LOCAL_TIME_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?"
_ZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def utc_date(timestamp_column: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_column}) / 86400)))"
    )


def utc_month(timestamp_column: str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(timestamp_column), "month")


def utc_hour(timestamp_column: str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.expr(f"int(pmod(unix_seconds({timestamp_column}), 86400) div 3600)")


def time_bucket(timestamp_column: str, seconds: int) -> Column:
    """Return the index of the timestamp's epoch-aligned tumbling window of length ``seconds``."""
    return F.expr(f"floor(unix_seconds({timestamp_column}) / {seconds:d})")


def time_bucket_start(timestamp_column: str, seconds: int) -> Column:
    """Return the start of the timestamp's epoch-aligned tumbling window of length ``seconds``."""
    return F.timestamp_seconds(time_bucket(timestamp_column, seconds) * seconds)


def within_days(
    timestamp_column: str, start_date: date | None, end_date: date
) -> Column:
    """Check whether a timestamp is in an inclusive UTC date range. ``start_date=None`` means no lower bound.

    The column is compared directly to allow predicate pushdown to the Parquet scan.
    """
    within_upper_bound = F.col(timestamp_column) <= datetime.combine(
        end_date, time.max, UTC
    )
    if start_date is None:
        return within_upper_bound
    return within_upper_bound & (
        F.col(timestamp_column) >= datetime.combine(start_date, time.min, UTC)
    )


def to_utc(text: Column) -> Column:
    """Parse an ISO timestamp string, applying its offset or defaulting to UTC. Returns null for invalid input."""
    with_offset = F.when(text.rlike(rf"{_LOCAL_TIME_PATTERN}{_ZONE_PATTERN}\z"), text)
    return with_offset.when(
        text.rlike(rf"{_LOCAL_TIME_PATTERN}\z"), F.concat(text, F.lit("Z"))
    ).try_cast("timestamp")


def normalize_iso_timestamp(text: Column) -> Column:
    """Normalize ISO strings for `to_utc`, handling date-only values, missing seconds and a space before the offset.

    Fractional seconds are truncated to six digits. Unsupported formats return null.
    """
    pattern = rf"\A(\d{{4}}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(?:(:\d\d)(?:(\.\d{{1,6}})\d*+)?)?(?: ?{_ZONE_PATTERN})?)?\z"
    with_placeholders = F.regexp_replace(
        F.when(text.rlike(pattern), text), pattern, "$1T<$2>[$3]$4$5"
    )
    with_defaults = F.replace(
        F.replace(with_placeholders, F.lit("<>"), F.lit("00:00")),
        F.lit("[]"),
        F.lit(":00"),
    )
    return F.translate(with_defaults, "<>[]", "")


def parse_utc(text: Column, pattern: str) -> Column:
    """Parse a string with a Spark datetime pattern, assuming UTC if it has no zone. Returns null for invalid input."""
    has_zone = set("VzOXxZ") & set("".join(pattern.split("'")[::2]))
    if has_zone:
        return F.try_to_timestamp(text, F.lit(pattern))
    return F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X"))


def format_iso_timestamp(timestamp_column: str) -> Column:
    """Format a timestamp as a UTC ISO string with microseconds and no offset. The first ten characters are the date."""
    text = F.to_csv(
        F.struct(timestamp_column), {"timestampFormat": ISO_FORMAT, "timeZone": "UTC"}
    )
    return F.when(F.isnotnull(timestamp_column), text)
