"""Line-level and aggregate sales reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, try_divide, when, year

from tillhouse.functions.measures import NET_TOTAL_TYPE, gross_amount, mean, net_amount
from tillhouse.functions.text import full_name
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.star import (
    get_booked_sales,
    aggregate_net_by_product,
    with_product,
    with_store,
)
from tillhouse.operators.subtotals import cube_with_distinct
from tillhouse.sources.warehouse import Source, Warehouse


def sales_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize all booked sales in one row: revenue after discount, quantity and average discount per sale."""
    return aggregate_net_by_product(Warehouse(spark, source)).agg(
        F.sum("revenue").cast(NET_TOTAL_TYPE).alias("total_revenue"),
        F.sum("quantity").cast("decimal(20,2)").alias("total_quantity"),
        mean(F.sum("discount_sum"), F.sum("priced_sales")).alias("avg_discount"),
    )


def sales_detail(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales to known customers, with customer, product and store names and revenue before discount."""
    wh = Warehouse(spark, source)
    customers = wh.customers.select("customer_key", full_name().alias("customer_name"))
    # Run the joins that may shuffle first, starting with the shorter name column, to keep shuffled rows narrow.
    enriched = join_lookup(wh.sales, customers, "customer_key")
    enriched = with_store(
        with_product(enriched, wh, "product_name", fact=wh.sales), wh, fact=wh.sales
    )
    return enriched.select(
        "customer_name", "product_name", "store_name", gross_amount().alias("revenue")
    )


def revenue_bands(
    spark: SparkSession, source: Source, low: int = 50, high: int = 100
) -> DataFrame:
    """Label booked sales by revenue after discount: High above `high`, Medium at or above `low`, otherwise Low."""
    revenue = col("revenue")
    label = when(revenue > high, "High").when(revenue >= low, "Medium").otherwise("Low")
    sales = get_booked_sales(Warehouse(spark, source), "product_name")
    return sales.select("product_name", net_amount().alias("revenue")).withColumn(
        "revenue_label", label
    )


def sale_diff_from_avg(spark: SparkSession, source: Source) -> DataFrame:
    """Return each booked sale's deviation from the average revenue after discount, to six decimal places.

    The average is a scalar subquery because an unpartitioned window would shuffle all sales into one partition.
    """
    wh = Warehouse(spark, source)
    mean_revenue = try_divide(F.sum("revenue"), F.sum("priced_sales"))
    average = (
        aggregate_net_by_product(wh).agg(mean_revenue.cast("decimal(29,6)")).scalar()
    )
    sales = get_booked_sales(wh).select("sales_id", net_amount().alias("revenue"))
    return sales.withColumn("diff_from_avg", col("revenue") - average)


def sales_by_day_channel_category(
    spark: SparkSession, source: Source, n: int = 20
) -> DataFrame:
    """Return the first `n` booked revenue totals after discount by day, channel and category, to spot-check a load."""
    keys = ("full_date", "channel", "category")
    totals = (
        get_booked_sales(Warehouse(spark, source), "category")
        .groupBy(*keys)
        .agg(F.sum(net_amount()).alias("sales"))
    )
    return totals.orderBy(*map(asc_nulls_last, keys)).limit(n)


def sales_subtotals(spark: SparkSession, source: Source) -> DataFrame:
    """Cube booked sale counts, revenue after discount and exact distinct customers by year, channel and category.

    The `all_years`, `all_channels` and `all_categories` flags distinguish subtotal rows from actual null values.
    """
    keys = ("year_num", "channel", "category")
    customer_totals = (
        get_booked_sales(Warehouse(spark, source), "category")
        .withColumn("year_num", year("full_date"))
        .groupBy(*keys, "customer_key")
        .agg(count("*").alias("sale_count"), F.sum(net_amount()).alias("net_revenue"))
    )
    flag_renames = {
        "all_year_num": "all_years",
        "all_channel": "all_channels",
        "all_category": "all_categories",
    }
    return (
        cube_with_distinct(
            customer_totals,
            keys,
            ["sale_count", "net_revenue"],
            "customer_key",
            "unique_customers",
        )
        .withColumnsRenamed(flag_renames)
        .withColumn("net_revenue", col("net_revenue").cast(NET_TOTAL_TYPE))
    )
