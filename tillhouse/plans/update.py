"""Incremental update of a stored warehouse from its three feeds."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from tillhouse.functions.dates import month_start
from tillhouse.functions.measures import GROSS_TOTAL_TYPE, NET_TOTAL_TYPE, net_amount
from tillhouse.model import CHANGE_LOGS, FACTS, Table
from tillhouse.operators.joins import join_lookup, make_sampler
from tillhouse.operators.ranking import with_surrogate_key
from tillhouse.operators.star import with_date_and_store
from tillhouse.plans.dimension_changes import upsert_changes, open_dimension_table
from tillhouse.plans.feed_load import load_sales_feed, open_sales_table
from tillhouse.plans.rebuild import open_warehouse
from tillhouse.session import run_concurrently
from tillhouse.sources.catalog import read_catalog_tables
from tillhouse.sources.files import Folder
from tillhouse.sources.storage import materialize
from tillhouse.sources.warehouse import Source, Warehouse, scan_table


def update_warehouse(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    namespace: str = "retail_updated",
    partition_facts: bool = False,
) -> DataFrame:
    """Apply the source's POS feed and change logs to the warehouse in `output_dir`, and summarize its sales.

    If there is no warehouse yet, one is built from the source first, under `namespace`. Tables are updated in place,
    so the views immediately reflect new sales, customers and products. The update is idempotent.

    Returns booked sales aggregated by month, category and current segment: the sale count, the count loaded from the
    feed, net revenue, and the value at current list prices.
    """
    folder, namespace = open_warehouse(
        spark, source, output_dir, namespace, partition_facts
    )
    # Load sales first so that no new customer or product is assigned a key that collides with a sale's orphan key.
    load_sales_feed(spark, source, folder)

    def upsert_dimension(table: Table) -> None:
        changes = scan_table(spark, source, CHANGE_LOGS[table])
        assign_keys = partial(_with_unused_keys, folder=folder, table=table)
        upsert_changes(
            open_dimension_table(spark, folder, table), table, changes, assign_keys
        )

    run_concurrently(spark, upsert_dimension, CHANGE_LOGS)
    return _monthly_summary(
        Warehouse(spark, read_catalog_tables(spark, namespace)),
        open_sales_table(spark, folder).read(),
    )


def _with_unused_keys(rows: DataFrame, folder: Folder, table: Table) -> DataFrame:
    """Assign `rows` the next surrogate keys after the dimension's maximum, skipping any a fact already references."""
    spark, key = rows.sparkSession, table.key
    [max_key] = (
        scan_table(spark, folder, table).agg(coalesce(F.max(key), lit(0))).first()
    )
    foreign_keys = (
        scan_table(spark, folder, fact).select(key)
        for fact in FACTS
        if table in fact.references
    )
    orphan_keys = materialize(
        reduce(DataFrame.union, foreign_keys).filter(col(key) > max_key).distinct()
    )
    end_key = max_key + rows.count()
    if orphan_keys.filter(col(key) <= end_key).isEmpty():
        return with_surrogate_key(rows, key, rows.columns[:1], start=max_key + 1)
    candidate_keys = spark.range(max_key + 1, end_key + 1 + orphan_keys.count()).toDF(
        key
    )
    unused_keys = with_surrogate_key(
        materialize(candidate_keys.join(orphan_keys, key, "left_anti")), "_turn", [key]
    )
    return (
        with_surrogate_key(rows, "_turn", rows.columns[:1])
        .join(unused_keys, "_turn")
        .drop("_turn")
    )


def _monthly_summary(wh: Warehouse, sales: DataFrame) -> DataFrame:
    products = wh.products.selectExpr(
        "product_key", "category", "unit_price AS list_price"
    )
    sampler = make_sampler(sales)
    booked_sales = join_lookup(
        with_date_and_store(sales, wh), products, "product_key", sample=sampler
    )
    return (
        join_lookup(
            booked_sales,
            wh.customers.select("customer_key", "segment"),
            "customer_key",
            "left",
            sampler,
        )
        .groupBy(month_start("full_date").alias("month_start"), "category", "segment")
        .agg(
            count("*").alias("sale_count"),
            count("message_id").alias("appended_count"),
            F.sum(net_amount()).cast(NET_TOTAL_TYPE).alias("net_revenue"),
            expr("sum(qty * list_price)").cast(GROSS_TOTAL_TYPE).alias("list_value"),
        )
    )
