"""Merge-on-read tables for sparse updates, where upsert cost should scale with the change rather than the table.

Each batch of changed rows is appended to the table's journal and merged by key with the base table at read time.
The batches are compacted into the base table once they exceed half its size or reach the pending batch limit.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.sizes import estimate_stored_bytes
from tillhouse.sources.files import Folder
from tillhouse.sources.journal import Journal
from tillhouse.sources.stored_table import StoredTable

Combine = Callable[[DataFrame, Sequence[str]], DataFrame]
"""Returns the current rows, given all versions of some keys (numbered oldest first in `_batch`) and the key columns."""

_MAX_PENDING_BATCHES = 256


def latest_batch(versions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep only the rows from the latest batch for each key."""
    return versions.withColumn(
        "_latest", F.max("_batch").over(Window.partitionBy(*key))
    ).filter("_batch = _latest")


def apply_pending_batches(
    base_df: DataFrame,
    journal: Journal,
    key: Sequence[str],
    combine: Combine = latest_batch,
) -> DataFrame:
    """Apply the pending batches in `journal` to `base_df`. Only rows with changed keys are grouped."""
    paths = [
        journal.path(f"batch-{batch_index}")
        for batch_index in range(journal.get("batches", 0))
    ]
    return (
        _merge_batches(base_df, base_df.sparkSession.read.parquet(*paths), key, combine)
        if paths
        else base_df
    )


def _merge_batches(
    base_df: DataFrame, batches_df: DataFrame, key: Sequence[str], combine: Combine
) -> DataFrame:
    changed_keys_df = batches_df.select(*key)
    versions = batches_df
    # `latest_batch` replaces base rows outright, so only other combine functions need to read them.
    if combine is not latest_batch:
        matched_df = join_null_safe(base_df, changed_keys_df, key, "left_semi")
        versions = matched_df.withColumn("_batch", lit(-1)).unionByName(batches_df)
    merged_df = combine(versions, key).select(
        *(col(field.name).cast(field.dataType) for field in base_df.schema)
    )
    return join_null_safe(base_df, changed_keys_df, key, "left_anti").unionByName(
        merged_df
    )


class LoggedTable:
    """A merge-on-read table `name` in `folder`. Rows with the same `key` are updated together using `combine`.

    A table created by another writer, such as a catalog table, has readers that are unaware of the journal, so each
    batch is merged into it immediately (copy-on-write).
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Folder,
        name: str,
        schema: str,
        key: Sequence[str],
        combine: Combine = latest_batch,
    ):
        self._table = StoredTable(spark, folder, name, schema, key)
        self._combine = combine
        self._journal = self._table.journal

    def sibling(self, extension: str) -> str:
        return self._table.sibling(extension)

    def exists(self) -> bool:
        return self._table.exists()

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table does not exist yet."""
        base_df = self._table.read()
        return (
            apply_pending_batches(
                base_df, self._journal, self._table.key, self._combine
            )
            if self.exists()
            else base_df
        )

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Atomically upsert `df`. A streaming micro-batch is skipped if its `batch_id` was already applied."""
        batch_index = self._journal.get("batches")
        batch_df = self._table.conformed(df).withColumn("_batch", lit(batch_index or 0))
        if not self.exists():
            self._table.create(df, batches=0, batch_bytes=0, batch_id=batch_id)
        elif batch_id is not None and batch_id <= self._journal.get("batch_id", -1):
            return
        elif batch_index is None:
            self._table.rewrite(
                _merge_batches(
                    self._table.read(), batch_df, self._table.key, self._combine
                ),
                batch_id=batch_id,
            )
        else:
            staged_df = self._journal.put(
                f"batch-{batch_index}", batch_df.hint("rebalance")
            )
            pending_bytes = self._journal.get("batch_bytes") + estimate_stored_bytes(
                staged_df
            )
            self._journal.update(
                batches=batch_index + 1, batch_bytes=pending_bytes, batch_id=batch_id
            )
            if (
                2 * pending_bytes > estimate_stored_bytes(self._table.read())
                or batch_index + 1 >= _MAX_PENDING_BATCHES
            ):
                self.compact()

    def compact(self) -> None:
        """Merge pending batches into the base table, making them visible to plain Parquet readers."""
        if self._journal.get("batches"):
            self._table.rewrite(self.read(), batches=0, batch_bytes=0)
