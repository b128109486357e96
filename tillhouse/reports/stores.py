"""Reports on physical and online stores. Stores with the same name are grouped together."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    desc,
    desc_nulls_last,
    lit,
)

from tillhouse.functions.measures import gross_amount, net_amount
from tillhouse.functions.text import full_name
from tillhouse.operators.star import get_booked_sales, with_store
from tillhouse.sources.warehouse import Source, Warehouse


def stores_in_regions(
    spark: SparkSession, source: Source, regions: Sequence[str] = ("Alberta", "Ontario")
) -> DataFrame:
    """Return the stores in the given regions."""
    stores = Warehouse(spark, source).stores
    return stores.filter(col("region").isin(*regions)).select(
        "store_name", "city", "region"
    )


def entity_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Return distinct store and customer names, each labelled with its entity type."""
    wh = Warehouse(spark, source)
    stores = wh.stores.select(
        col("store_name").alias("entity_name"), lit("Store").alias("entitytype")
    )
    customers = wh.customers.select(
        full_name().alias("entity_name"), lit("Customer").alias("entitytype")
    )
    return stores.unionByName(customers).distinct()


def store_sales_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue before discount and exact distinct customers per store with sales, highest revenue first."""
    wh = Warehouse(spark, source)
    return (
        with_store(wh.sales, wh, fact=wh.sales)
        .groupBy("store_name")
        .agg(
            F.sum(gross_amount()).alias("total_sales"),
            count_distinct("customer_key").alias("unique_customers"),
        )
        .orderBy(desc("total_sales"))
    )


def top_store_product_pair(
    spark: SparkSession, source: Source, n: int = 1
) -> DataFrame:
    """Return the top `n` (store name, product name) pairs by booked revenue after discount."""
    return (
        get_booked_sales(Warehouse(spark, source), "product_name")
        .groupBy("store_name", "product_name")
        .agg(F.sum(net_amount()).alias("total_revenue"))
        .orderBy(
            desc_nulls_last("total_revenue"),
            asc_nulls_last("store_name"),
            asc_nulls_last("product_name"),
        )
        .limit(n)
    )
