"""Joins between fact and dimension tables.

Dimensions within the broadcast limit are broadcast; larger ones use a shuffle join with hot keys salted (see
`join_lookup`). The date and store dimensions are joined first, so usually at most the product join shuffles a fact
table. In functions that take both, `fact` is the base scan that `df` derives from, used to detect hot keys cheaply.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit, when

from tillhouse.functions.measures import gross_amount, net_amount
from tillhouse.operators.joins import join_lookup, make_sampler, filter_existing_keys
from tillhouse.sources.warehouse import Warehouse


def with_date(fact: DataFrame, warehouse: Warehouse, how: str = "inner") -> DataFrame:
    """Join the date dimension on `date_key` to add `full_date`. Unmatched rows are kept if `how` is "left"."""
    # Filter nulls explicitly: Spark infers this filter for only some consumers of a result, which prevents scan reuse.
    return join_lookup(
        fact,
        warehouse.dates.select("date_key", "full_date").filter("full_date IS NOT NULL"),
        "date_key",
        how,
    )


def with_store(
    df: DataFrame, warehouse: Warehouse, fact: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the store dimension to add `store_name` and `channel`.

    If `how` is "left", keep all rows and add `known_store`, which is true for matched rows and null otherwise.
    """
    stores = warehouse.stores.select("store_key", "store_name", "channel")
    if how == "left":
        stores = stores.withColumn("known_store", lit(True))
    return join_lookup(df, stores, "store_key", how, make_sampler(fact))


def with_product(
    df: DataFrame,
    warehouse: Warehouse,
    *columns: str,
    fact: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Join the product dimension to add `columns`. Unmatched rows are kept if `how` is "left".

    Only the selected columns count towards the broadcast limit, so omitting product names may allow a broadcast join.
    """
    return join_lookup(
        df,
        warehouse.products.select("product_key", *columns),
        "product_key",
        how,
        make_sampler(fact),
    )


def with_date_and_store(
    fact: DataFrame, warehouse: Warehouse, how: str = "inner"
) -> DataFrame:
    """Join the date and store dimensions. Unmatched rows are kept if `how` is "left"."""
    return with_store(with_date(fact, warehouse, how), warehouse, fact, how)


def get_booked_sales(
    warehouse: Warehouse, *product_columns: str, sales: DataFrame | None = None
) -> DataFrame:
    """Return the sales that count as revenue: those matching the date, store and product dimensions.

    `sales` defaults to the full sales fact table. Returns and duplicate sales are retained.
    """
    sales = warehouse.sales if sales is None else sales
    enriched_sales = with_date_and_store(sales, warehouse)
    if product_columns:
        return with_product(enriched_sales, warehouse, *product_columns, fact=sales)
    return filter_existing_keys(
        enriched_sales, warehouse.products, "product_key", make_sampler(sales)
    )


def aggregate_by_product(
    df: DataFrame, warehouse: Warehouse, *totals: Column, also_by: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate `totals` by product and `also_by`, then inner join the product name and category.

    Aggregating before the product join removes key skew and shuffles one row per product per task, not one per sale.
    """
    products = warehouse.products.select("product_key", "product_name", "category")
    return (
        df.groupBy("product_key", *also_by).agg(*totals).join(products, "product_key")
    )


def get_sales_for_dates(dates: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the sales for the given rows of the date dimension.

    The date keys, bounded by the size of the dimension, are collected into an IN filter. Unlike a join, this lets
    the scan prune the partitions and row groups of all other dates.
    """
    date_keys = ", ".join(str(key) for [key] in dates.select("date_key").collect())
    return warehouse.sales.filter(
        f"date_key IN ({date_keys})" if date_keys else "false"
    )


def aggregate_daily_revenue(
    warehouse: Warehouse, sales: DataFrame | None = None
) -> DataFrame:
    """Sum booked sales after discount into `daily_revenue` per `full_date`. `sales` defaults to the full fact table."""
    return (
        get_booked_sales(warehouse, sales=sales)
        .groupBy("full_date")
        .agg(F.sum(net_amount()).alias("daily_revenue"))
    )


def aggregate_net_by_product(warehouse: Warehouse) -> DataFrame:
    """Aggregate booked sales by product into `revenue` after discount, `quantity`, `discount_sum` and `priced_sales`."""
    return aggregate_sales_by_product(warehouse).filter("booked").drop("booked")


def aggregate_sales_by_product(warehouse: Warehouse) -> DataFrame:
    """Return the `aggregate_net_by_product` totals for every product in the dimension with at least one sale.

    The `booked` column indicates whether any of the product's sales are booked.
    """
    is_booked = expr("full_date IS NOT NULL AND known_store IS NOT NULL")
    booked_discount = when(is_booked, col("discount_pct"))
    totals = (
        F.sum(when(is_booked, net_amount())).alias("revenue"),
        F.sum(when(is_booked, col("qty"))).alias("quantity"),
        F.sum(booked_discount).alias("discount_sum"),
        count(booked_discount).alias("priced_sales"),
        bool_or(is_booked).alias("booked"),
    )
    return aggregate_by_product(
        with_date_and_store(warehouse.sales, warehouse, "left"), warehouse, *totals
    )


def aggregate_gross_by_customer(warehouse: Warehouse) -> DataFrame:
    """Return `total_revenue` before discount per `customer_key` in the fact table, including null and unmatched keys."""
    return aggregate_sales_by_customer(warehouse).drop("sale_count")


def aggregate_sales_by_customer(warehouse: Warehouse) -> DataFrame:
    """Return the `aggregate_gross_by_customer` totals with a `sale_count` for each customer key."""
    return warehouse.sales.groupBy("customer_key").agg(
        F.sum(gross_amount()).alias("total_revenue"), count("*").alias("sale_count")
    )
