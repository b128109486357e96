"""Streaming aggregation of customer totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.functions.measures import GROSS_TOTAL_TYPE, gross_amount
from tillhouse.functions.orders import earliest_order
from tillhouse.model import FACT_SALES
from tillhouse.sources.files import Folder
from tillhouse.sources.logged_table import LoggedTable
from tillhouse.sources.storage import resolve_output_folder
from tillhouse.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_stream,
    run_stream,
    sum_columns,
)

TOTALS_SCHEMA = (
    f"customer_key bigint, sale_count bigint, total_revenue {GROSS_TOTAL_TYPE}, first_date_key bigint, "
    "last_date_key bigint, first_order_id string"
)


def stream_customer_totals(
    spark: SparkSession,
    source: Folder,
    output_dir: Folder | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain `customer_totals`: each customer's sale count, revenue before discount, first order and last sale date.

    Anonymous sales are grouped as one customer. A late-arriving sale with an earlier date replaces the first order.
    Each micro-batch writes only its own partial aggregates, without reading the stored totals.
    """
    folder = resolve_output_folder(spark, output_dir)
    totals_table = LoggedTable(
        spark, folder, "customer_totals", TOTALS_SCHEMA, ["customer_key"], _merge_totals
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_table.upsert(_merge_totals(batch_df, ["customer_key"]), batch_id)

    partial_totals_df = read_stream(spark, source, FACT_SALES, trigger).select(
        "customer_key",
        lit(1).alias("sale_count"),
        gross_amount().alias("total_revenue"),
        col("date_key").alias("first_date_key"),
        col("date_key").alias("last_date_key"),
        col("order_id").alias("first_order_id"),
    )
    return run_stream(partial_totals_df, totals_table, process_batch, trigger)


def _merge_totals(totals: DataFrame, key: Sequence[str]) -> DataFrame:
    first_order = earliest_order("first_date_key", "first_order_id")
    return totals.groupBy(*key).agg(
        *sum_columns("sale_count", "total_revenue"),
        first_order["date_key"].alias("first_date_key"),
        F.max("last_date_key").alias("last_date_key"),
        first_order["order_id"].alias("first_order_id"),
    )
