"""Date and time expressions. All results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    trunc,
    year,
)


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    return (
        year(date_col).cast("bigint") * 10_000
        + month(date_col) * 100
        + dayofmonth(date_col)
    )


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(date_col, "month")


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date_col, "week")


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since year 0, for computing differences in calendar months."""
    return year(date_col) * 12 + month(date_col) - 1


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour. `date_trunc` would shift hours that fall in a daylight saving gap."""
    return make_timestamp_ntz(
        year(timestamp),
        month(timestamp),
        dayofmonth(timestamp),
        hour(timestamp),
        lit(0),
        lit(0),
    )
