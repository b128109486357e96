"""Helpers for reading a table as a stream and writing its micro-batches with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.model import Table
from tillhouse.operators.joins import join_null_safe
from tillhouse.sources.files import Folder, SharedPath, table_path
from tillhouse.sources.logged_table import LoggedTable
from tillhouse.sources.stored_table import PartitionIds, StoredTable


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size for a streaming query.

    If `every` is set (e.g. "1 minute"), the query polls for new files at that interval until stopped. Otherwise it
    processes all available data and terminates. `files_per_batch` limits the batch size, and therefore the work lost
    if the query is interrupted.
    """

    every: str | None = None
    files_per_batch: int = 10_000


AVAILABLE_NOW = TriggerConfig()


def read_stream(
    spark: SparkSession, source: Folder, table: Table, trigger: TriggerConfig
) -> DataFrame:
    """Read the table's Parquet files as a stream using its declared schema."""
    if not isinstance(source, Folder):
        raise TypeError("a stream needs a folder as its source")
    path = table_path(source, table.name)
    location = SharedPath(spark, path)
    if location.exists() and not location.is_folder():
        # The file source accepts a directory or a glob pattern, but not a single file path.
        parent_dir, _, filename = path.rpartition("/")
        path = parent_dir + "/{" + filename + "}"
    # By default, Spark skips files more than a week older than the newest one it has seen.
    reader = spark.readStream.options(
        maxFilesPerTrigger=trigger.files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(table.schema).parquet(path)


def run_stream(
    stream: DataFrame,
    table: StoredTable | LoggedTable,
    process_batch: Callable[[DataFrame, int], object],
    trigger: TriggerConfig,
) -> DataFrame:
    """Call `process_batch(batch, batch_id)` for each micro-batch and return the target table when the query ends.

    On restart, Spark can replay the last batch with the same ID, so `process_batch` must be idempotent. The
    checkpoint is stored next to the table because neither is usable without the other.
    """
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", table.sibling("checkpoint")
    )
    writer = (
        writer.trigger(processingTime=trigger.every)
        if trigger.every
        else writer.trigger(availableNow=True)
    )
    query = writer.foreachBatch(process_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return table.read().drop("batch_id")


def merge_batch_totals(
    table: StoredTable,
    batch_totals: DataFrame,
    batch_id: int,
    *agg_exprs: Column,
    finish: Callable[[DataFrame], DataFrame] = lambda totals: totals,
) -> PartitionIds:
    """Merge a micro-batch's totals into the table using `agg_exprs` and return the changed partition IDs.

    State lives in the table, so executor memory does not grow with the stream. Each row records the last batch
    applied to it in `batch_id`, which makes the merge idempotent. `finish` adds derived columns to the merged totals.
    """

    def merge_totals(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        applied_keys = existing.filter(col("batch_id") >= batch_id).select(*table.key)
        new_totals = join_null_safe(
            incoming, applied_keys, table.key, "left_anti"
        ).withColumn("batch_id", lit(batch_id))
        combined = existing.unionByName(new_totals, allowMissingColumns=True)
        return finish(
            combined.groupBy(*table.key).agg(
                *agg_exprs, F.max("batch_id").alias("batch_id")
            )
        )

    return table.merge(batch_totals, merge_totals)


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]
