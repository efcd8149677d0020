"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from datetime import date, datetime

# Default month range for reports with a fixed calendar.
FIRST_MONTH = date(2022, 1, 1)
LAST_MONTH = date(2026, 6, 1)


def month_start(timestamp: str) -> str:
    """Truncate a timestamp to the first day of its month."""
    return f"trunc(CAST({timestamp} AS DATE), 'month')"


def months_apart(start: str, end: str) -> str:
    """Return the number of calendar months from `start` to `end`, ignoring the day of month."""
    return f"(12 * (year({end}) - year({start})) + month({end}) - month({start}))"


def month_range(first: str, last: str) -> str:
    """Return an array of month start dates from `first` to `last`, inclusive."""
    return f"transform(sequence(0, {months_apart(first, last)}), i -> add_months({first}, i))"


def epoch_micros(timestamp: str) -> str:
    """Convert a timestamp to microseconds since the Unix epoch."""
    seconds = (
        f"CAST({timestamp} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS DECIMAL(19,6))"
    )
    return f"CAST({seconds} * 1000000 AS BIGINT)"


def micros_to_timestamp(micros: str) -> str:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return (
        f"(TIMESTAMP_NTZ '1970-01-01 00:00:00' + ({micros}) * INTERVAL 1 MICROSECOND)"
    )


def date_literal(value: date) -> str:
    """Format a date as a SQL DATE literal."""
    return f"DATE '{value.isoformat()}'"


def timestamp_literal(value: date | datetime) -> str:
    """Format a datetime, or a date at midnight, as a SQL TIMESTAMP_NTZ literal."""
    return f"TIMESTAMP_NTZ '{value.isoformat()}'"
