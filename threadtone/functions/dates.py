"""UTC calendar fields derived from epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

MONTH_FORMAT = "yyyy-MM"


def utc_day(column: str = "created_utc") -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(
        F.floor(F.col(column) / SECONDS_PER_DAY).try_cast("int")
    )


def format_month(day: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(day, MONTH_FORMAT)


def utc_month(column: str = "created_utc") -> Column:
    """Convert epoch seconds to a UTC month, formatted as ``yyyy-MM``."""
    return format_month(utc_day(column))


def utc_quarter(column: str = "created_utc") -> Column:
    """Convert epoch seconds to the first day of the UTC calendar quarter."""
    return F.trunc(utc_day(column), "quarter")
