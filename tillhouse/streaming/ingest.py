"""Streaming ingestion and validation of the point-of-sale feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit

from tillhouse.functions.dates import hour_start
from tillhouse.functions.measures import GROSS_TOTAL_TYPE, gross_amount, zero_if_null
from tillhouse.model import SALES_FEED
from tillhouse.sources.files import Folder
from tillhouse.sources.sales_feed import (
    FIELDS,
    parse_valid_sales,
    get_rejected_messages,
)
from tillhouse.sources.storage import resolve_output_folder
from tillhouse.sources.stored_table import StoredTable, by_day, by_month
from tillhouse.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    merge_batch_totals,
    read_stream,
    run_stream,
    sum_columns,
)

_MESSAGE = "message_id bigint, sent_at timestamp_ntz, batch_id bigint"
ACCEPTED_SCHEMA = f"{_MESSAGE}, " + ", ".join(
    f"{column} {data_type}" for column, data_type in FIELDS.items()
)
REJECTED_SCHEMA = f"{_MESSAGE}, line string, reason string, col string"
HOURLY_SCHEMA = f"hour_start timestamp_ntz, accepted bigint, rejected bigint, gross_revenue {GROSS_TOTAL_TYPE}, batch_id bigint"


def stream_sales_ingest(
    spark: SparkSession,
    source: Folder,
    output_dir: Folder | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
    most_files: int = 64,
) -> DataFrame:
    """Route each feed message exactly once to `feed_sales` or `feed_quarantine`, and return hourly load metrics.

    A redelivered message has the same `sent_at` as the original, so deduplication only reads that day's partition of
    the two tables. This catches arbitrarily late duplicates without keeping every message ID in streaming state.
    Daily partitions with more than `most_files` small files are compacted.
    """
    folder = resolve_output_folder(spark, output_dir)
    sales = StoredTable(
        spark, folder, "feed_sales", ACCEPTED_SCHEMA, ["message_id"], by_day("sent_at")
    )
    quarantine = StoredTable(
        spark,
        folder,
        "feed_quarantine",
        REJECTED_SCHEMA,
        ["message_id"],
        by_day("sent_at"),
    )
    hourly_metrics = StoredTable(
        spark,
        folder,
        "feed_hourly_load",
        HOURLY_SCHEMA,
        ["hour_start"],
        by_month("hour_start"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted_df = _store_new_messages(
            sales, parse_valid_sales(batch_df), batch_id, most_files
        )
        rejected_df = _store_new_messages(
            quarantine, get_rejected_messages(batch_df), batch_id, most_files
        )
        merge_batch_totals(
            hourly_metrics,
            _aggregate_hourly_load_metrics(accepted_df, rejected_df),
            batch_id,
            *sum_columns("accepted", "rejected", "gross_revenue"),
        )

    return run_stream(
        read_stream(spark, source, SALES_FEED, trigger),
        hourly_metrics,
        process_batch,
        trigger,
    )


def _store_new_messages(
    table: StoredTable, messages_df: DataFrame, batch_id: int, most_files: int
) -> DataFrame:
    """Append new messages and return all rows written by this batch, including its earlier attempts."""
    partitions = table.append_new(messages_df.withColumn("batch_id", lit(batch_id)))
    table.merge_small_files(partitions or [], most_files)
    return table.read(partitions).filter(col("batch_id") == batch_id)


def _aggregate_hourly_load_metrics(
    accepted_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    return (
        accepted_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy(hour_start("sent_at").alias("hour_start"))
        .agg(
            count_if(isnull("reason")).alias("accepted"),
            count("reason").alias("rejected"),
            zero_if_null(F.sum(gross_amount())).alias("gross_revenue"),
        )
    )
