"""Order-level reports. An order consists of all sales rows with the same `order_id`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, lit

from tillhouse.functions.dates import month_start
from tillhouse.functions.measures import gross_amount, mean
from tillhouse.operators.pairs import (
    build_basket_items,
    find_frequent_pairs,
    with_item_values,
)
from tillhouse.operators.ranking import with_rank
from tillhouse.operators.star import with_date
from tillhouse.sources.storage import materialize
from tillhouse.sources.warehouse import Source, Warehouse


def order_value_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly order and line counts with the average, exact median and maximum order value before discount.

    Each order is assigned to the month of its earliest line. The median is computed from a cumulative count over
    distinct order values, so no single task holds all of a month's orders.
    """
    wh = Warehouse(spark, source)
    orders = (
        with_date(wh.sales.filter("order_id IS NOT NULL"), wh)
        .groupBy("order_id")
        .agg(
            F.min("full_date").alias("day"),
            F.sum(gross_amount()).alias("value"),
            count("*").alias("lines"),
        )
    )
    histogram = materialize(
        orders.groupBy(month_start("day").alias("month_start"), "value").agg(
            count("*").alias("orders"), F.sum("lines").alias("lines")
        )
    )
    # Safe to broadcast: one row per calendar month.
    monthly_counts = broadcast(
        histogram.groupBy("month_start").agg(F.sum("orders").alias("order_count"))
    )
    ranked = with_rank(
        histogram,
        "place",
        ["value"],
        partition_by=["month_start"],
        running={"orders_so_far": "orders"},
    )
    middle_values_sum = _value_at("(order_count + 1) DIV 2") + _value_at(
        "order_count DIV 2 + 1"
    )
    return (
        ranked.join(monthly_counts, "month_start")
        .groupBy("month_start", "order_count")
        .agg(
            F.sum("lines").alias("line_count"),
            mean(expr("sum(value * orders)"), "order_count").alias("avg_order_value"),
            mean(middle_values_sum, lit(2)).alias("median_order_value"),
            F.max("value").alias("max_order_value"),
        )
    )


def _value_at(position: str) -> Column:
    return expr(f"min(value) FILTER (WHERE orders_so_far >= {position})")


def products_bought_together(
    spark: SparkSession, source: Source, min_orders: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in at least `min_orders` orders; `lift` is observed over expected frequency.

    Returns and zero-quantity lines are excluded. There is no cap on order size.
    """
    items = build_basket_items(
        Warehouse(spark, source).sales.filter("qty > 0"), "order_id", "product_key"
    )
    total_orders = (
        items.groupBy("size").count().agg(expr("sum(count DIV size)")).scalar()
    )
    orders_per_product = materialize(
        items.groupBy("item").agg(count("*").alias("orders"))
    )
    return (
        with_item_values(
            find_frequent_pairs(items, min_orders), orders_per_product, items
        )
        .selectExpr(
            "item_a AS product_a",
            "item_b AS product_b",
            "baskets AS pair_orders",
            "orders_a",
            "orders_b",
        )
        .withColumn(
            "lift",
            expr("double(pair_orders)")
            * total_orders
            / expr("double(orders_a) * orders_b"),
        )
    )
