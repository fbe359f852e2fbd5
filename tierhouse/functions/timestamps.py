"""Time in the warehouse: `timestamp_ntz` values that mean UTC, whatever the session's time zone is."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    regexp_replace,
    rtrim,
    timestamp_add,
    trunc,
    unix_micros,
    when,
)

TimestampLike = datetime | date | str

_COMMON_ISO_PATTERN = r"^\d{4}-\d\d-\d\d(T\d\d:\d\d(:\d\d(\.\d+)?)?Z?)?\z"
_GENERAL_ISO_PATTERN = (
    r"^\d{4}(-?)\d\d\1\d\dT\d\d(:?)\d\d(\2\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?\z"
)
_ISO_REPLACEMENTS = {
    r"^(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d):?(\d*)[.,]?(\d*)": "$1-$2-$3T$4:$5:$6.$70",
    r":\.": ":00.",
    r"\.\d+\z": "$0Z",
}
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_naive_utc(timestamp: TimestampLike) -> datetime:
    """Convert a timestamp to a naive UTC datetime. Values without a time zone are assumed to be UTC."""
    parsed = datetime.fromisoformat(str(timestamp))
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def utc_timestamp_lit(timestamp: TimestampLike) -> Column:
    """Return a `timestamp_ntz` literal for the given timestamp in UTC."""
    return expr(f"TIMESTAMP_NTZ '{to_naive_utc(timestamp)}'")


def parse_iso(column: str) -> Column:
    """Parse an ISO-8601 string as a UTC timestamp, returning null for other formats and invalid dates."""
    text = col(column)
    # Normalize first: Spark parses only the extended format, with "." as the decimal separator and seconds present
    # before any offset.
    extended_iso = text
    for pattern, replacement in _ISO_REPLACEMENTS.items():
        extended_iso = regexp_replace(extended_iso, pattern, replacement)
    general_ts = timestamp_add(
        "MICROSECOND", unix_micros(extended_iso.try_cast("timestamp")), expr(_EPOCH)
    )
    common_ts = rtrim(text, lit("Z")).try_cast("timestamp_ntz")
    return when(text.rlike(_COMMON_ISO_PATTERN), common_ts).when(
        text.rlike(_GENERAL_ISO_PATTERN), general_ts
    )


def epoch_seconds(column: str) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch."""
    return (col(column) - expr(_EPOCH)).cast("bigint")


def truncate_to_day(column: str) -> Column:
    """Truncate a timestamp to its calendar date."""
    return col(column).cast("date")


def truncate_to_month(column: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(truncate_to_day(column), "month")
