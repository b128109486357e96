"""Batch ingestion of the point-of-sale (POS) feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.model import FACT_SALES
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ranking import with_surrogate_key
from tillhouse.sources.files import Folder
from tillhouse.sources.sales_feed import parse_valid_sales, get_rejected_messages
from tillhouse.sources.storage import Scratch, resolve_output_folder
from tillhouse.sources.stored_table import StoredTable
from tillhouse.sources.warehouse import Source, Warehouse

QUARANTINE_TABLE = "sales_quarantine"
QUARANTINE_SCHEMA = "message_id bigint, line string, reason string, col string"
LEDGER_TABLE = "loaded_messages"


def quarantine_sales_feed(
    spark: SparkSession, source: Source, output_dir: Folder | None = None
) -> DataFrame:
    """Idempotently append invalid feed messages to `sales_quarantine`, with their rejection reason."""
    quarantine = _open_quarantine_table(spark, resolve_output_folder(spark, output_dir))
    quarantine.append_new(get_rejected_messages(Warehouse(spark, source).sales_feed))
    return quarantine.read()


def load_sales_feed(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    partition_facts: bool = False,
) -> DataFrame:
    """Append valid feed messages to the sales fact table with new surrogate keys, and quarantine invalid ones.

    The target is the fact table in `output_dir`, either unpartitioned or partitioned by day. If it does not exist, it
    is initialized from the source, partitioned by day when `partition_facts` is set. Appended sales keep their
    `message_id` in an extra column that is not exposed to reports. The ids are also tracked in `loaded_messages`, so
    only new messages are validated and none is loaded twice.

    Returns all sales loaded from the feed so far.
    """
    wh = Warehouse(spark, source)
    folder = resolve_output_folder(spark, output_dir)
    fact = open_sales_table(spark, folder, partition_facts)
    if not fact.exists():
        fact.create(wh.sales.withColumn("message_id", lit(None)))
    quarantine = _open_quarantine_table(spark, folder)
    seen_ids = update_ledger(fact).read().union(quarantine.read().select("message_id"))

    with Scratch() as scratch:
        new_ids = scratch.store(
            wh.sales_feed.select("message_id")
            .distinct()
            .join(seen_ids, "message_id", "left_anti")
        )
        if not new_ids.isEmpty():
            messages = scratch.store(
                join_lookup(wh.sales_feed, new_ids, "message_id").dropDuplicates(
                    ["message_id"]
                )
            )
            quarantine.append_all_or_none(get_rejected_messages(messages))
            next_key = fact.journal.get("largest_key", 0) + 1
            sales = scratch.store(parse_valid_sales(messages))
            fact.append_all_or_none(
                with_surrogate_key(
                    sales, FACT_SALES.key, ["message_id"], start=next_key
                )
            )
    return fact.read().filter("message_id IS NOT NULL")


def open_sales_table(
    spark: SparkSession, folder: Folder, partition_if_new: bool = False
) -> StoredTable:
    """Open the sales fact table in `folder`, including the `message_id` column for sales loaded from the feed."""
    schema = f"message_id bigint, {FACT_SALES.schema}"
    partitioning = "date_key" if partition_if_new else ""
    return StoredTable(
        spark, folder, FACT_SALES.name, schema, [FACT_SALES.key], partitioning
    )


def update_ledger(fact: StoredTable) -> StoredTable:
    """Record the message ids and maximum key of the sales appended since the last call, and return the ledger.

    Older sales are skipped using file statistics. Call this before deleting sales, so that their messages are not
    reloaded and their keys are not reused.
    """
    ledger = fact.companion(LEDGER_TABLE, "message_id bigint", ["message_id"])
    high_watermark = fact.journal.get("largest_key")
    new_sales = (
        fact.read()
        if high_watermark is None
        else fact.read().filter(col(FACT_SALES.key) > high_watermark)
    )
    max_key, message_count = new_sales.agg(
        F.max(FACT_SALES.key), count("message_id")
    ).first()
    if message_count:
        ledger.append_new(new_sales.select("message_id").dropna())
    if max_key is not None:
        fact.journal.update(largest_key=max_key)
    return ledger


def _open_quarantine_table(spark: SparkSession, folder: Folder) -> StoredTable:
    return StoredTable(
        spark, folder, QUARANTINE_TABLE, QUARANTINE_SCHEMA, ["message_id"]
    )
