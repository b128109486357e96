"""Read the warehouse tables with their declared schemas."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillhouse import model
from tillhouse.sources.files import Folder, table_path
from tillhouse.sources.journal import Journal
from tillhouse.sources.logged_table import apply_pending_batches

Source = Folder | Mapping[str, DataFrame]
"""A directory containing `<table>.parquet`, or a mapping of table names to DataFrames."""


def scan_table(spark: SparkSession, source: Source, table: model.Table) -> DataFrame:
    """Return a table with exactly its declared columns and types. No rows are read until an action runs."""
    if isinstance(source, Mapping):
        return source[table.name].selectExpr(*table.casts)
    # Restore the declared column order: Spark puts partition columns last regardless of the schema.
    base_df = (
        spark.read.schema(table.schema)
        .parquet(table_path(source, table.name))
        .selectExpr(*table.columns)
    )
    if table in model.CHANGE_LOGS:
        return apply_pending_batches(
            base_df, Journal(spark, source, table.name), [table.key]
        )
    return base_df


def _lazy_table_property(table: model.Table) -> cached_property:
    return cached_property(lambda self: scan_table(self.spark, self.source, table))


class Warehouse:
    """The tables of one source. Each is opened lazily, so only the tables a job reads need to exist."""

    dates = _lazy_table_property(model.DIM_DATE)
    customers = _lazy_table_property(model.DIM_CUSTOMER)
    products = _lazy_table_property(model.DIM_PRODUCT)
    stores = _lazy_table_property(model.DIM_STORE)
    promotions = _lazy_table_property(model.DIM_PROMOTION)
    sales = _lazy_table_property(model.FACT_SALES)
    traffic = _lazy_table_property(model.FACT_WEB_TRAFFIC)
    sales_feed = _lazy_table_property(model.SALES_FEED)
    customer_changes = _lazy_table_property(model.CUSTOMER_CHANGES)
    product_changes = _lazy_table_property(model.PRODUCT_CHANGES)

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self.source = source
