"""Incrementally updated Parquet tables that recover from an interrupted job when it is rerun.

Spark commits output files one at a time, so a crash can leave a partial write. Non-idempotent changes therefore use
the table's journal as a write-ahead log: they are staged in full and marked as pending until applied. Opening the
table completes any pending change. A table supports only one writer at a time.
"""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegralType, StructType

from tillhouse.sources.files import Folder, SharedPath, table_path
from tillhouse.sources.journal import Journal

PartitionIds = Sequence[int] | None
"""A subset of a table's partitions, or None for all of them."""

_SMALL_FILE_BYTES = 4 * 1024**2


def hash_buckets(spark: SparkSession, column: str) -> str:
    """Return a partition expression that hashes `column` into one bucket per cluster core."""
    return f"pmod(xxhash64({column}), {spark.sparkContext.defaultParallelism})"


def by_month(column: str) -> str:
    """Return a monthly (yyyyMM) partition expression for a date or timestamp column."""
    return f"year({column}) * 100 + month({column})"


def by_day(column: str) -> str:
    """Return a daily (yyyyMMdd) partition expression for a date or timestamp column."""
    return f"({by_month(column)}) * 100 + day({column})"


class StoredTable:
    """The Parquet table `name` in `folder`, whose rows are identified by the `key` columns.

    `partitioning` is an integer column or SQL expression that must be the same for rows with the same key. It only
    applies to new tables; an existing table keeps its partitioning, even if another writer created it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Folder,
        name: str,
        schema: str,
        key: Sequence[str],
        partitioning: str = "",
    ):
        self.spark = spark
        self.folder = folder
        self.key = list(key)
        self.path = table_path(folder, name)
        self.schema = StructType.fromDDL(schema)
        self.journal = Journal(spark, folder, name)
        self._root = SharedPath(spark, self.path)
        self.partitioning = (
            self._stored_partitioning() if self.exists() else partitioning
        )
        self._part = (
            self.partitioning if self.partitioning in self.schema.names else "part"
        )
        self._finish_noted_change()

    def sibling(self, extension: str) -> str:
        """Return the path `<name>.<extension>` next to the table."""
        return self.path.removesuffix("parquet") + extension

    def companion(self, name: str, schema: str, key: Sequence[str]) -> "StoredTable":
        """Return an audit table in the same directory, which is reset whenever this table is recreated."""
        table = StoredTable(self.spark, self.folder, name, schema, key)
        companions = self.journal.get("companions", [])
        if name not in companions:
            table.journal.restart(change="create")
            self.journal.update(companions=[*companions, name])
        return table

    def exists(self) -> bool:
        pending_change = self.journal.get("change")
        return pending_change == "replace" or (
            pending_change != "create" and self._root.exists()
        )

    def read(self, partitions: PartitionIds = None) -> DataFrame:
        """Return the stored rows, or an empty DataFrame if the table does not exist yet."""
        if not self.exists():
            return self._scan().limit(0)
        if partitions is None:
            return self._scan(self.path)
        partition_dirs = filter(
            self._root.holds, (f"{self._part}={partition}" for partition in partitions)
        )
        return self._scan(
            *(f"{self.path}/{folder}" for folder in partition_dirs), basePath=self.path
        )

    def create(self, df: DataFrame, **journal_entries: Any) -> None:
        """Write the table's initial data. The table is not considered to exist until the write completes."""
        self.journal.restart(change="create")
        self._write(df, "overwrite")
        self.journal.restart(partitioning=self.partitioning, **journal_entries)

    def append_new(self, df: DataFrame) -> PartitionIds:
        """Deduplicate `df` by key, append the rows with new keys, and return the partitions the input falls in.

        This is idempotent: a retry appends whatever an interrupted call missed, so no pending change is recorded.
        """
        df = df.dropDuplicates(self.key)
        if not self.exists():
            self.create(df)
            return None
        incoming_df = self.journal.put("arrived", df)
        partitions = self.parts_of(incoming_df)
        # Semi-joining first lets Spark broadcast a small incoming batch instead of shuffling the table.
        matched_df = self.read(partitions).join(incoming_df, self.key, "left_semi")
        self._write(incoming_df.join(matched_df, self.key, "left_anti"), "append")
        return partitions

    def append_all_or_none(self, df: DataFrame) -> None:
        """Append rows that must be committed together, such as a range of consecutive keys."""
        if not self.exists():
            self.create(df)
            return
        staged_df = self.journal.put("staged", self.conformed(df))
        self.journal.update(change="append")
        self._write(staged_df, "append")
        self.journal.update(change=None)

    def merge(
        self,
        changes_df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> PartitionIds:
        """Overwrite the affected partitions with `combine(existing rows, changes_df)` and return their IDs."""
        if not self.exists():
            self.create(combine(self.read(), changes_df))
            return None
        incoming_df = self.journal.put("arrived", changes_df)
        partitions = self.parts_of(incoming_df)
        if partitions != []:
            self.rewrite(combine(self.read(partitions), incoming_df), partitions)
        return partitions

    def upsert(self, df: DataFrame, on: Sequence[str] | None = None) -> PartitionIds:
        """Upsert `df`, replacing all stored rows that match the `on` columns (default: the key). Nulls never match."""
        on = list(on or self.key)
        return self.merge(
            self.conformed(df),
            lambda old, new: old.join(new, on, "left_anti").unionByName(new),
        )

    def rewrite(
        self, df: DataFrame, partitions: PartitionIds = None, **journal_entries: Any
    ) -> None:
        """Overwrite `partitions` with `df`, which may read from this table, and commit `journal_entries` with it."""
        self.journal.put("staged", self.conformed(df))
        self.journal.update(change="replace", parts=partitions, **journal_entries)
        self._finish_noted_change()

    def replace_partitions(self, df: DataFrame, partitions: PartitionIds) -> None:
        """Overwrite `partitions` with `df`, which must not read from this table. Retry the call if interrupted."""
        if not self.exists():
            self.create(df)
        elif partitions is None:
            self._write(df, "overwrite")
        else:
            # Dynamic partition overwrite skips partitions with no incoming rows, so truncate those explicitly.
            for partition in set(partitions) - set(self.parts_of(df)):
                self._scan().drop(self._part).write.parquet(
                    f"{self.path}/{self._part}={partition}", mode="overwrite"
                )
            self._write(df, "overwrite", "dynamic")

    def merge_small_files(self, partitions: Sequence[int], most_files: int) -> None:
        """Compact any of `partitions` that have more than `most_files` files averaging under 4 MB.

        This limits write amplification to 4 MB per appended file, regardless of partition size.
        """
        stats = {
            partition: self._root.extent(f"{self._part}={partition}")
            for partition in partitions
        }
        fragmented = [
            p
            for p, (num_files, size) in stats.items()
            if num_files > max(most_files, size / _SMALL_FILE_BYTES)
        ]
        if fragmented:
            self.rewrite(self.read(fragmented), fragmented)

    def parts_of(self, df: DataFrame) -> PartitionIds:
        if not self.partitioning:
            return None
        return sorted(
            partition
            for [partition] in df.selectExpr(self.partitioning).distinct().collect()
        )

    def conformed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.schema
            )
        )

    def _stored_partitioning(self) -> str:
        if (recorded_partitioning := self.journal.get("partitioning")) is not None:
            return recorded_partitioning
        if self._root.is_folder() and not self._root.holds("*=*"):
            return ""
        for field in self.schema:
            if isinstance(field.dataType, IntegralType) and self._root.holds(
                f"{field.name}=*/*.parquet"
            ):
                return field.name
        raise ValueError(
            f"{self.path} holds a table in another layout; choose another output folder"
        )

    def _finish_noted_change(self) -> None:
        if self.journal.get("change") == "append":
            self.append_new(self._scan(self.journal.path("staged")))
        elif self.journal.get("change") == "replace":
            self.replace_partitions(
                self._scan(self.journal.path("staged")), self.journal.get("parts")
            )
        else:
            return
        self.journal.update(change=None, parts=None)

    def _write(
        self, df: DataFrame, mode: str, partition_overwrite_mode: str = "static"
    ) -> None:
        df = self.conformed(df)
        if self.partitioning:
            # Rebalancing keeps the file count per partition low while splitting partitions too large for one task.
            df = df.withColumn(self._part, expr(self.partitioning)).hint(
                "rebalance", self._part
            )
        writer = df.write.option("partitionOverwriteMode", partition_overwrite_mode)
        writer.parquet(
            self.path, mode=mode, partitionBy=self._part if self.partitioning else None
        )
        self._tell_catalog()

    def _tell_catalog(self) -> None:
        """Refresh the catalog table, if there is one, so its readers see new files and partitions."""
        table_name = self.journal.get("catalog_name")
        if table_name and self.spark.catalog.tableExists(table_name):
            if any(
                column.isPartition
                for column in self.spark.catalog.listColumns(table_name)
            ):
                self.spark.catalog.recoverPartitions(table_name)
            self.spark.catalog.refreshTable(table_name)

    def _scan(self, *paths: str, **options: str) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .options(**options)
            .parquet(*paths)
            .select(*self.schema.names)
        )
