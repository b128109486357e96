"""Product catalog and sales performance reports. Revenue is from booked sales, after discount."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    expr,
    lag,
    lead,
    lit,
    when,
)

from tillhouse.functions.dates import month_number, month_start
from tillhouse.functions.measures import (
    NET_TOTAL_TYPE,
    is_above_mean,
    unrounded_mean,
    net_amount,
    zero_if_null,
    safe_divide,
)
from tillhouse.operators.ranking import with_rank
from tillhouse.operators.star import (
    aggregate_net_by_product,
    aggregate_by_product,
    with_date_and_store,
)
from tillhouse.sources.storage import materialize
from tillhouse.sources.warehouse import Source, Warehouse


def active_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return active products, sorted by category and descending price."""
    products = Warehouse(spark, source).products
    return (
        products.filter("active")
        .select("product_name", "category", "subcategory", "unit_price", "active")
        .orderBy(
            asc_nulls_last("category"),
            desc_nulls_last("unit_price"),
            asc_nulls_last("product_name"),
        )
    )


def products_by_name(
    spark: SparkSession, source: Source, patterns: Sequence[str] = ("S%", "%er")
) -> DataFrame:
    """Return products whose name matches any of the case-sensitive LIKE patterns."""
    matches = reduce(
        or_, (col("product_name").like(pattern) for pattern in patterns), lit(False)
    )
    return (
        Warehouse(spark, source)
        .products.filter(matches)
        .select("product_name", "unit_price")
    )


def products_above_avg_price(spark: SparkSession, source: Source) -> DataFrame:
    """Return products whose list price is above the average of all products, including inactive ones."""
    products = Warehouse(spark, source).products
    return products.filter(is_above_mean(products, "unit_price")).select(
        "product_name", "unit_price"
    )


def category_price_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average list price and product count per category and subcategory."""
    products = Warehouse(spark, source).products
    return products.groupBy("category", "subcategory").agg(
        unrounded_mean("unit_price").alias("avg_price"),
        count("*").alias("product_count"),
    )


def products_never_sold(
    spark: SparkSession, source: Source, *, totals: DataFrame | None = None
) -> DataFrame:
    """Return products with no sales, including inactive ones.

    Python callers can pass the source's cached `aggregate_sales_by_product` result as `totals` to skip the sales scan.
    """
    wh = Warehouse(spark, source)
    sold_keys = (
        wh.sales.select("product_key").distinct()
        if totals is None
        else totals.select("product_key")
    )
    return wh.products.join(sold_keys, "product_key", "left_anti").select(
        "product_name", "category", "unit_price"
    )


def unsold_catalog_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and share of unsold products, and how many were viewed, by category and active flag."""
    wh = Warehouse(spark, source)
    sold_keys = wh.sales.select("product_key").distinct().withColumn("sold", lit(True))
    viewed_keys = (
        wh.traffic.filter("page_views > 0")
        .select("product_key")
        .distinct()
        .withColumn("viewed", lit(True))
    )
    is_unsold = col("sold").isNull()
    return (
        wh.products.join(sold_keys, "product_key", "left")
        .join(viewed_keys, "product_key", "left")
        .groupBy("category", "active")
        .agg(
            count("*").alias("product_count"),
            count_if(is_unsold).alias("unsold_count"),
            count_if(is_unsold & col("viewed")).alias("viewed_unsold_count"),
        )
        .withColumn("unsold_share", safe_divide("unsold_count", "product_count"))
    )


def top_categories(spark: SparkSession, source: Source, n: int = 3) -> DataFrame:
    """Return the top `n` categories by revenue."""
    totals = _aggregate_revenue_by(Warehouse(spark, source), "category")
    return totals.orderBy(
        desc_nulls_last("total_revenue"), asc_nulls_last("category")
    ).limit(n)


def product_rank_in_category(spark: SparkSession, source: Source) -> DataFrame:
    """Rank product names by revenue within each category. Ties share a rank and leave a gap, as with SQL RANK."""
    totals = materialize(
        _aggregate_revenue_by(Warehouse(spark, source), "category", "product_name")
    )
    ranked = with_rank(
        totals,
        "revenue_rank",
        ["total_revenue"],
        partition_by=["category"],
        descending=True,
    )
    return ranked.withColumn("revenue_rank", col("revenue_rank").cast("int"))


def product_monthly_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's monthly revenue from its first sale to its last, filling missing months with 0.

    Each row includes the previous month's revenue, the running total and the product's category rank for that month.
    """
    wh = Warehouse(spark, source)
    monthly_sales = aggregate_by_product(
        with_date_and_store(wh.sales, wh),
        wh,
        zero_if_null(F.sum(net_amount())).alias("revenue"),
        also_by=[month_start("full_date").alias("month")],
    )
    filled_months = materialize(_fill_missing_months(monthly_sales))
    ranked = with_rank(
        filled_months,
        "category_rank",
        ["monthly_revenue"],
        partition_by=["month_start", "category"],
        descending=True,
    )
    return ranked.withColumn("category_rank", col("category_rank").cast("int"))


def _aggregate_revenue_by(wh: Warehouse, *product_columns: str) -> DataFrame:
    return (
        aggregate_net_by_product(wh)
        .groupBy(*product_columns)
        .agg(F.sum("revenue").cast(NET_TOTAL_TYPE).alias("total_revenue"))
    )


def _fill_missing_months(monthly_sales: DataFrame) -> DataFrame:
    """Fill gaps by exploding each row over the missing months after it, using one window over the sparse input."""
    month_window = Window.partitionBy("product_key").orderBy("month")
    month_index = month_number("month")
    is_consecutive = month_index - month_number(lag("month").over(month_window)) == 1
    window_columns = {
        "span": coalesce(
            month_number(lead("month").over(month_window)) - month_index, lit(1)
        ),
        "before": when(is_consecutive, lag("revenue").over(month_window)).when(
            ~is_consecutive, 0
        ),
        "running_revenue": F.sum("revenue").over(month_window).cast(NET_TOTAL_TYPE),
    }
    return (
        monthly_sales.withColumns(window_columns)
        .withColumn("step", expr("explode(sequence(0, span - 1))"))
        .selectExpr(
            "product_key",
            "add_months(month, step) AS month_start",
            "category",
            "IF(step = 0, revenue, 0) AS monthly_revenue",
            "CASE step WHEN 0 THEN before WHEN 1 THEN revenue ELSE 0 END AS prev_month_revenue",
            "running_revenue",
        )
    )
