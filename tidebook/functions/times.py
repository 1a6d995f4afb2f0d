"""UTC timestamp expressions that are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def run_timestamp_lit(run_time: datetime | None) -> Column:
    """Return ``run_time`` (default: now) as a literal, treating a naive datetime as UTC."""
    timestamp = run_time or datetime.now(UTC)
    return F.lit(timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC))


def utc_date(column: str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({column}) / 86400)))")


def utc_hour(column: str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return F.expr(f"timestamp_seconds(floor(unix_seconds({column}) / 3600) * 3600)")


def format_utc_timestamp(column: str) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SSZ``."""
    second_of_day = F.pmod(F.unix_seconds(column), 86400)
    hms = [
        F.floor(second_of_day / 3600),
        F.floor(second_of_day / 60) % 60,
        second_of_day % 60,
    ]
    return F.format_string("%sT%02d:%02d:%02dZ", utc_date(column).cast("string"), *hms)
