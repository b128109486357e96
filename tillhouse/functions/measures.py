"""Monetary sales measures. Amounts are exact decimals computed from each sale's own price and discount."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, try_divide

GROSS_TOTAL_TYPE = "decimal(31,4)"
NET_TOTAL_TYPE = "decimal(35,2)"

_MILLIONTHS = 1_000_000


def gross_amount() -> Column:
    """Return revenue before discount."""
    return expr("qty * unit_price")


def discount_amount() -> Column:
    """Return the discount as a monetary amount."""
    return gross_amount() * col("discount_pct")


def unrounded_net_amount() -> Column:
    """Return revenue after discount, or null if the discount is null."""
    return gross_amount() * expr("1 - discount_pct")


def net_amount() -> Column:
    """Return booked revenue after discount, with each sale rounded to cents (half away from zero)."""
    return F.round(unrounded_net_amount(), 2)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the quotient as a double, or null if the divisor is 0."""
    return try_divide(
        _to_column(dividend).cast("double"), _to_column(divisor).cast("double")
    )


def mean(total: Column | str, count: Column | str) -> Column:
    """Return the unrounded mean as a double, given a decimal total and a count.

    Spark's `avg` rounds a decimal mean to the input scale plus four digits. Scaling to integer millionths before
    dividing rounds only once, so mathematically equal means are also equal as doubles and tie in rankings.
    """
    return safe_divide(
        _to_column(total) * _MILLIONTHS, _to_column(count).cast("double") * _MILLIONTHS
    )


def unrounded_mean(value: Column | str) -> Column:
    """Aggregate the non-null values into their unrounded mean."""
    return mean(F.sum(value), F.count(value))


def is_above_mean(df: DataFrame, column: str) -> Column:
    """Check whether the decimal `column` is strictly greater than its mean over `df`.

    Compares value * count > sum, because a rounded mean would misclassify values close to it.
    """
    stats = df.agg(
        struct(F.sum(column).alias("total"), F.count(column).alias("values"))
    ).scalar()
    return col(column) * stats["values"] > stats["total"]


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
