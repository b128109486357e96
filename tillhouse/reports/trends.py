"""Trends in booked revenue after discount.

Sales are aggregated by day before any window is applied, so windows hold one row per day regardless of data volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, month, year

from tillhouse.functions.measures import NET_TOTAL_TYPE, net_amount, zero_if_null
from tillhouse.operators.drops import find_revenue_drops
from tillhouse.operators.star import get_booked_sales, aggregate_daily_revenue
from tillhouse.sources.warehouse import Source, Warehouse


def daily_running_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue and its running total for each day with sales, ordered by date."""
    running_total = (
        F.sum("daily_revenue").over(Window.orderBy("full_date")).cast(NET_TOTAL_TYPE)
    )
    return (
        aggregate_daily_revenue(Warehouse(spark, source))
        .withColumn("running_total_revenue", running_total)
        .orderBy("full_date")
    )


def monthly_revenue_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue per calendar month in chronological order.

    Each day is counted once per matching date dimension row; use `date_uniqueness_check` to detect duplicate dates.
    """
    wh = Warehouse(spark, source)
    return (
        aggregate_daily_revenue(wh)
        .join(wh.dates.select("full_date"), "full_date")
        .groupBy(
            year("full_date").alias("year_num"), month("full_date").alias("month_num")
        )
        .agg(F.sum("daily_revenue").cast(NET_TOTAL_TYPE).alias("monthly_revenue"))
        .orderBy("year_num", "month_num")
    )


def revenue_drop_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return days with lower revenue than the previous day with sales, ordered by date."""
    return (
        find_revenue_drops(aggregate_daily_revenue(Warehouse(spark, source)))
        .drop("prev_date")
        .orderBy("full_date")
    )


def revenue_drop_drivers(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each drop from the previous day with sales by channel and category. The changes sum to the drop."""
    breakdown = (
        get_booked_sales(Warehouse(spark, source), "category")
        .groupBy(col("full_date").alias("day"), "channel", "category")
        .agg(F.sum(net_amount()).alias("amount"))
    )
    daily_revenue = breakdown.groupBy(col("day").alias("full_date")).agg(
        F.sum("amount").alias("daily_revenue")
    )
    comparison_dates = find_revenue_drops(daily_revenue).selectExpr(
        "full_date", "prev_date", "explode(array(full_date, prev_date)) AS day"
    )
    return (
        comparison_dates.join(breakdown, "day")
        .groupBy("full_date", "prev_date", "channel", "category")
        .agg(
            zero_if_null(expr("sum(amount) FILTER (WHERE day = full_date)"))
            .cast(NET_TOTAL_TYPE)
            .alias("revenue"),
            zero_if_null(expr("sum(amount) FILTER (WHERE day = prev_date)"))
            .cast(NET_TOTAL_TYPE)
            .alias("prev_revenue"),
        )
        .withColumn(
            "revenue_change", expr("revenue - prev_revenue").cast(NET_TOTAL_TYPE)
        )
    )
