"""Aggregate expression for finding a customer's first order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def earliest_order(date_key_col: str, order_id_col: str) -> Column:
    """Aggregate into a struct with the earliest date key and the smallest order id on that date (null ids last).

    A plain `min` is partially aggregated before the shuffle, so customers with many sales do not cause skew.
    """
    order_id = col(order_id_col)
    return F.min(
        struct(
            col(date_key_col).alias("date_key"),
            order_id.isNull().alias("unnumbered"),
            order_id.alias("order_id"),
        )
    )
