"""Point-in-time reports that join sales to change log values as of the sale date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tillhouse.functions.dates import month_start
from tillhouse.functions.measures import GROSS_TOTAL_TYPE, NET_TOTAL_TYPE, net_amount
from tillhouse.operators.history import (
    get_latest_daily_records,
    value_as_of,
    build_scd2_history,
    with_timeline,
)
from tillhouse.operators.joins import join_lookup, make_sampler
from tillhouse.operators.star import with_date
from tillhouse.sources.warehouse import Source, Warehouse


def revenue_by_segment_at_sale(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly revenue after discount by customer segment as of the sale date and by current segment.

    Each sale with a match in the date dimension is counted once. Unknown segments are null.
    """
    wh = Warehouse(spark, source)
    customers = wh.customers.selectExpr(
        "customer_key", "customer_id", "segment AS current_segment"
    )
    customers = _with_history(customers, wh.customer_changes, "customer_id", "segment")
    # Pre-aggregate to one row per customer and day so high-volume customers don't skew the join.
    return (
        with_date(wh.sales, wh)
        .groupBy("customer_key", "full_date")
        .agg(count("*").alias("sales"), F.sum(net_amount()).alias("revenue"))
        .join(customers, "customer_key", "left")
        .withColumns(
            {
                "month_start": month_start("full_date"),
                "segment_at_sale": value_as_of("full_date"),
            }
        )
        .groupBy("month_start", "segment_at_sale", "current_segment")
        .agg(
            F.sum("sales").alias("sale_count"),
            F.sum("revenue").cast(NET_TOTAL_TYPE).alias("net_revenue"),
        )
    )


def sales_off_list_price(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales whose unit price differs from the list price as of the sale date, with the revenue difference."""
    wh = Warehouse(spark, source)
    products = wh.products.filter("product_id IS NOT NULL").select(
        "product_key", "product_id"
    )
    products = _with_history(products, wh.product_changes, "product_id", "unit_price")
    return (
        join_lookup(
            with_date(wh.sales, wh),
            products,
            "product_key",
            sample=make_sampler(wh.sales),
        )
        .withColumn("list_price", value_as_of("full_date"))
        .filter("unit_price <> list_price")
        .withColumn(
            "price_gap", expr("qty * (unit_price - list_price)").cast(GROSS_TOTAL_TYPE)
        )
        .select(
            "sales_id",
            "full_date",
            "product_id",
            "unit_price",
            "list_price",
            "price_gap",
        )
    )


def _with_history(
    dimension: DataFrame, changes: DataFrame, id_column: str, value_column: str
) -> DataFrame:
    history = build_scd2_history(
        get_latest_daily_records(changes, id_column, [value_column]),
        id_column,
        value_column,
    )
    return with_timeline(dimension, history, id_column, value_column)
