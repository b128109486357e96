"""Streaming aggregations of booked revenue, net of discounts.

Dimension joins and aggregations run as a batch job on each micro-batch. Streaming plans support neither sampling nor
adaptive query execution, so a best-selling product would skew the join to a large catalog onto a single task.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillhouse.functions.measures import NET_TOTAL_TYPE, net_amount
from tillhouse.model import FACT_SALES
from tillhouse.operators.drops import find_revenue_drops
from tillhouse.operators.star import get_booked_sales
from tillhouse.sources.files import Folder
from tillhouse.sources.storage import resolve_output_folder
from tillhouse.sources.stored_table import StoredTable, hash_buckets
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    merge_batch_totals,
    read_stream,
    run_stream,
    sum_columns,
)

CHANNEL_DAYS_SCHEMA = (
    f"full_date date, channel string, sale_count bigint, daily_revenue {NET_TOTAL_TYPE}, running_revenue {NET_TOTAL_TYPE}, "
    "batch_id bigint"
)
STORE_DAYS_SCHEMA = (
    f"store_key bigint, full_date date, daily_revenue {NET_TOTAL_TYPE}, batch_id bigint"
)
STORE_DROPS_SCHEMA = f"store_key bigint, full_date date, daily_revenue {NET_TOTAL_TYPE}, prev_date date, prev_day_revenue {NET_TOTAL_TYPE}"


def stream_daily_revenue(
    spark: SparkSession,
    source: Folder,
    output_dir: Folder | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain `channel_daily_revenue` with the daily sale count, revenue and running revenue per channel.

    The table is partitioned by channel, so a late-arriving sale updates its day and all later running totals in a
    single merge.
    """
    wh = Warehouse(spark, source)
    folder = resolve_output_folder(spark, output_dir)
    key = ["full_date", "channel"]
    daily_table = StoredTable(
        spark,
        folder,
        "channel_daily_revenue",
        CHANNEL_DAYS_SCHEMA,
        key,
        hash_buckets(spark, "channel"),
    )

    def process_batch(sales: DataFrame, batch_id: int) -> None:
        totals = (
            get_booked_sales(wh, sales=sales)
            .groupBy(*key)
            .agg(
                count("*").alias("sale_count"),
                F.sum(net_amount()).alias("daily_revenue"),
            )
        )
        merge_batch_totals(
            daily_table,
            totals,
            batch_id,
            *sum_columns("sale_count", "daily_revenue"),
            finish=_with_running_revenue,
        )

    return run_stream(
        _read_sales_stream(spark, source, pace), daily_table, process_batch, pace
    )


def stream_store_revenue_drops(
    spark: SparkSession,
    source: Folder,
    output_dir: Folder | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain `store_revenue_drops` with the days on which a store's revenue fell from its previous selling day.

    A late-arriving sale can insert, update or delete alerts for its own day and the next. Daily totals are therefore
    stored in `store_daily_revenue`, and alerts are recomputed for the partitions each micro-batch changes.
    """
    wh = Warehouse(spark, source)
    folder = resolve_output_folder(spark, output_dir)
    key = ["store_key", "full_date"]
    daily_table = StoredTable(
        spark,
        folder,
        "store_daily_revenue",
        STORE_DAYS_SCHEMA,
        key,
        hash_buckets(spark, "store_key"),
    )
    drops_table = StoredTable(
        spark,
        folder,
        "store_revenue_drops",
        STORE_DROPS_SCHEMA,
        key,
        daily_table.partitioning,
    )

    def process_batch(sales: DataFrame, batch_id: int) -> None:
        totals = (
            get_booked_sales(wh, sales=sales)
            .groupBy(*key)
            .agg(F.sum(net_amount()).alias("daily_revenue"))
        )
        partition_ids = merge_batch_totals(
            daily_table, totals, batch_id, *sum_columns("daily_revenue")
        )
        drops_table.replace_partitions(
            find_revenue_drops(daily_table.read(partition_ids), per=["store_key"]),
            partition_ids,
        )

    return run_stream(
        _read_sales_stream(spark, source, pace), drops_table, process_batch, pace
    )


def _read_sales_stream(
    spark: SparkSession, source: Folder, pace: TriggerConfig
) -> DataFrame:
    """Read only the sales columns needed for revenue, since Spark cannot prune columns through `foreachBatch`."""
    sales = read_stream(spark, source, FACT_SALES, pace)
    return sales.select(
        "date_key", "store_key", "product_key", "qty", "unit_price", "discount_pct"
    )


def _with_running_revenue(days: DataFrame) -> DataFrame:
    channel_window = Window.partitionBy("channel").orderBy("full_date")
    return days.withColumn(
        "running_revenue", F.sum("daily_revenue").over(channel_window)
    )
