"""Demand reports: category seasonality and suspected product stockouts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    expr,
    lag,
    lead,
    month,
    row_number,
    sequence,
    weekday,
    when,
)

from tillhouse.functions.measures import (
    NET_TOTAL_TYPE,
    gross_amount,
    net_amount,
    zero_if_null,
    safe_divide,
)
from tillhouse.operators.star import get_booked_sales, with_date
from tillhouse.sources.storage import materialize
from tillhouse.sources.warehouse import Source, Warehouse


def revenue_seasonality(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily booked revenue per category, with seasonal indexes and seasonally adjusted revenue.

    Missing days between a category's first and last sale are filled with 0. Each index is the mean for that weekday
    or month of the year divided by the overall daily mean, and is null unless the overall mean is positive.
    `adjusted_revenue` is revenue divided by both indexes when both are positive, so any remaining dip is not seasonal.
    """
    date_window = Window.partitionBy("category").orderBy("sold_on")
    daily_revenue = (
        get_booked_sales(Warehouse(spark, source), "category")
        .groupBy("category", col("full_date").alias("sold_on"))
        .agg(F.sum(net_amount()).alias("sold"))
        .withColumn(
            "quiet_until",
            coalesce(date_sub(lead("sold_on").over(date_window), 1), "sold_on"),
        )
        .withColumn("full_date", explode(sequence("sold_on", "quiet_until")))
        .withColumn(
            "revenue",
            zero_if_null(expr("IF(full_date = sold_on, sold, NULL)")).cast(
                NET_TOTAL_TYPE
            ),
        )
    )

    def mean_by(*period_columns: Column) -> Column:
        period_window = Window.partitionBy("category", *period_columns)
        return safe_divide(
            F.sum("revenue").over(period_window), count("*").over(period_window)
        )

    def seasonal_index(period: Column) -> Column:
        return when(mean_by() > 0, mean_by(period) / mean_by())

    adjusted_expr = "IF(weekday_index > 0 AND month_index > 0, double(revenue) / (weekday_index * month_index), NULL)"
    return (
        daily_revenue.select("category", "full_date", "revenue")
        .withColumns(
            {
                "weekday_index": seasonal_index(weekday("full_date")),
                "month_index": seasonal_index(month("full_date")),
            }
        )
        .withColumn("adjusted_revenue", expr(adjusted_expr))
    )


def suspected_stockouts(
    spark: SparkSession, source: Source, expected_days: int = 5
) -> DataFrame:
    """Find sales gaps during which a product was expected to sell on at least `expected_days` trading days.

    Returns are excluded, and a trading day is any day with a sale. Expected sales frequency and `missed_revenue`
    (before discount) are based on the product's averages since its first sale. `page_views` counts the product's
    views during the gap, and `is_open` flags gaps that extend to the latest trading day.
    """
    wh = Warehouse(spark, source)
    daily_sales = materialize(
        with_date(wh.sales.filter("qty > 0"), wh)
        .groupBy("product_key", "full_date")
        .agg(F.sum(gross_amount()).alias("revenue"))
        .join(wh.products, "product_key", "left_semi")
    )
    product_window = Window.partitionBy("product_key")
    day_window = product_window.orderBy("day_number")
    gap_columns = {
        "gap_end": coalesce(lead("day_before").over(day_window), "last_day"),
        "gap_days": coalesce(lead("day_number").over(day_window) - 1, "all_days")
        - col("day_number"),
        "days_listed": col("all_days") - F.min("day_number").over(product_window) + 1,
        "days_sold": count("*").over(product_window),
        "total_revenue": F.sum("revenue").over(product_window),
    }
    gaps = (
        daily_sales.join(_index_trading_days(daily_sales), "full_date")
        .withColumns(gap_columns)
        .filter(
            col("gap_days") * col("days_sold") >= expected_days * col("days_listed")
        )
        .selectExpr(
            "product_key",
            "day_after AS gap_start",
            "gap_end",
            "int(gap_days) AS gap_days",
            "gap_end = last_day AS is_open",
            "double(total_revenue) * gap_days / days_listed AS missed_revenue",
        )
    )
    views = (
        with_date(wh.traffic, wh)
        .groupBy(col("product_key").alias("viewed"), "full_date")
        .sum("page_views")
    )
    return (
        gaps.join(
            views,
            expr("viewed = product_key AND full_date BETWEEN gap_start AND gap_end"),
            "left",
        )
        .groupBy(*gaps.columns)
        .agg(zero_if_null(F.sum("sum(page_views)")).alias("page_views"))
    )


def _index_trading_days(daily_sales: DataFrame) -> DataFrame:
    """Number the trading days and add adjacent dates. One row per day keeps the global window and broadcast small."""
    date_window = Window.orderBy("full_date")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    calendar_columns = {
        "day_number": row_number().over(date_window),
        "day_before": lag("full_date").over(date_window),
        "day_after": lead("full_date").over(date_window),
        "all_days": count("*").over(unbounded_window),
        "last_day": F.max("full_date").over(unbounded_window),
    }
    return broadcast(
        daily_sales.select("full_date").distinct().withColumns(calendar_columns)
    )
