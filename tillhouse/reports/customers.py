"""Customer profile and purchase reports. All revenue in this module is gross (before discount)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, lit

from tillhouse.functions.measures import (
    GROSS_TOTAL_TYPE,
    is_above_mean,
    gross_amount,
    mean,
)
from tillhouse.functions.orders import earliest_order
from tillhouse.functions.text import email_domain
from tillhouse.operators.groups import with_group_totals
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.star import aggregate_gross_by_customer
from tillhouse.sources.warehouse import Source, Warehouse


def customer_email_domains(spark: SparkSession, source: Source) -> DataFrame:
    """Return every customer with their signup date, segment and email domain."""
    customers = Warehouse(spark, source).customers
    return customers.select(
        "first_name",
        "last_name",
        "signup_date",
        "segment",
        email_domain("email").alias("email_domain"),
    )


def customers_by_email(
    spark: SparkSession, source: Source, pattern: str = "%gmail.com%"
) -> DataFrame:
    """Return the customers whose email matches a case-sensitive LIKE pattern."""
    customers = Warehouse(spark, source).customers
    return customers.filter(col("email").like(pattern)).select(
        "first_name", "last_name", "email"
    )


def customers_per_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Count the accounts in each segment, in descending order of count."""
    customers = Warehouse(spark, source).customers
    return (
        customers.groupBy("segment")
        .agg(count("*").alias("customer_count"))
        .orderBy(desc("customer_count"))
    )


def customers_never_purchased(spark: SparkSession, source: Source) -> DataFrame:
    """Return the customers with no sales."""
    wh = Warehouse(spark, source)
    buyers = aggregate_gross_by_customer(wh)
    return wh.customers.join(buyers, "customer_key", "left_anti").select(
        "first_name", "last_name", "email"
    )


def customers_above_avg_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return the customers whose revenue is above the average total per customer key.

    The average excludes customers with no sales, and treats all anonymous sales as one customer.
    """
    wh = Warehouse(spark, source)
    totals = aggregate_gross_by_customer(wh)
    above_average = totals.filter(is_above_mean(totals, "total_revenue"))
    # Use a null-safe join: plain equality would push a not-null filter into one branch, aggregating the fact twice.
    return join_null_safe(
        wh.customers, above_average, ["customer_key"], "left_semi"
    ).select("first_name", "last_name")


def customer_revenue_windows(
    spark: SparkSession, source: Source, *, per_customer: DataFrame | None = None
) -> DataFrame:
    """Return every sale with its customer's total and average per sale; anonymous sales count as one customer.

    Python callers can pass the source's cached `aggregate_sales_by_customer` result as `per_customer` to reduce scans
    of the sales table.
    """
    sales = Warehouse(spark, source).sales.select(
        "customer_key", "order_id", gross_amount().alias("revenue")
    )
    aggs = {"total_revenue_per_customer": F.sum("revenue"), "sale_count": count("*")}
    if per_customer is not None:
        per_customer = per_customer.selectExpr(
            "customer_key",
            "total_revenue AS total_revenue_per_customer",
            "sale_count",
            "sale_count AS row_count",
        )
    return (
        with_group_totals(sales, ["customer_key"], aggs, per_group=per_customer)
        .withColumn(
            "avg_order_value_per_customer",
            mean("total_revenue_per_customer", "sale_count"),
        )
        .drop("sale_count")
    )


def first_order_per_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first order for each customer key, breaking same-day ties by the smallest order id."""
    sales = Warehouse(spark, source).sales
    first_orders = sales.groupBy("customer_key").agg(
        earliest_order("date_key", "order_id").alias("earliest")
    )
    return first_orders.select(
        "customer_key", "earliest.order_id", "earliest.date_key", lit(1).alias("rn")
    )


def top_customers(spark: SparkSession, source: Source, n: int = 5) -> DataFrame:
    """Return the top `n` customer names by revenue.

    Customers with the same name are grouped together; see `customer_identity_groups` for revenue per person.
    """
    wh = Warehouse(spark, source)
    return (
        aggregate_gross_by_customer(wh)
        .join(wh.customers, "customer_key")
        .groupBy("first_name", "last_name")
        .agg(F.sum("total_revenue").cast(GROSS_TOTAL_TYPE).alias("total_revenue"))
        .orderBy(
            desc("total_revenue"),
            asc_nulls_last("first_name"),
            asc_nulls_last("last_name"),
        )
        .limit(n)
    )
