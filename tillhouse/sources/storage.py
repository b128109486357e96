"""Full-table writes for published results and for intermediate results that truncate a long lineage."""

import tempfile
import uuid
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillhouse.sources.files import Folder, SharedPath, table_path
from tillhouse.sources.warehouse import Source

CHECKPOINT_DIR = "spark.checkpoint.dir"


def new_shared_path(spark: SparkSession) -> str:
    """An unused path in the folder that `spark.checkpoint.dir` names, which outlives any executor.

    A local session without that setting gets a temporary folder until it ends; a cluster must name its own.
    """
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="tillhouse-")
        SharedPath(spark, temp_dir).remove_on_exit()
        spark.sparkContext.setCheckpointDir(temp_dir)
        root = spark.sparkContext.getCheckpointDir()
    return f"{root.rstrip('/')}/tillhouse/{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output_dir: Folder | None, apart_from: Source | None = None
) -> str:
    """Return the URI of `output_dir`, or of a new shared directory if it is None.

    A job whose output tables are named like its inputs passes its source as `apart_from` to avoid overwriting it.
    """
    if output_dir is None:
        return SharedPath(spark, new_shared_path(spark)).uri()
    folder = SharedPath(spark, output_dir).uri()
    if apart_from is not None and _reads_from(spark, apart_from, folder):
        raise ValueError(
            f"this job would overwrite its own input in {folder}; choose another output folder"
        )
    return folder


def store_table(df: DataFrame, folder: Folder, name: str) -> DataFrame:
    """Write `df` as the table `name`, overwriting any existing table, and read it back."""
    path = table_path(folder, name)
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def count_stored_rows(spark: SparkSession, paths: Sequence[str]) -> list[int]:
    """Return the row count of each Parquet table in `paths`, summed from file footers in a single query."""
    # Only the DataSource V2 Parquet reader supports aggregate pushdown. Enable it in a cloned session so the
    # caller's other query plans are unaffected.
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    # The stages are the same for every table, and this lets them reuse the generated code.
    session.conf.set("spark.sql.codegen.useIdInClassName", "false")
    # A count reads no columns, but without a placeholder schema Spark would run a schema inference job per table.
    count_dfs = (
        session.read.schema("_unread int").parquet(path).agg(lit(path), count("*"))
        for path in paths
    )
    counts_by_path = dict(reduce(DataFrame.union, count_dfs).collect())
    return [counts_by_path[path] or 0 for path in paths]


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and read it back, so a plan that reuses it computes it only once.

    Unlike a cache, the written table survives executor loss and gives the planner accurate size statistics. It is
    deleted when the application ends.
    """
    return _write_and_read_back(df, new_shared_path(df.sparkSession))


class Scratch:
    """Context manager for intermediate tables that are deleted when the `with` block exits."""

    def __init__(self) -> None:
        self._made: list[tuple[DataFrame, SharedPath]] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.release(*(df for df, _ in self._made))

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` and track it for cleanup. See `materialize`."""
        path = new_shared_path(df.sparkSession)
        materialized_df = _write_and_read_back(df, path)
        self._made.append((materialized_df, SharedPath(df.sparkSession, path)))
        return materialized_df

    def release(self, *dfs: DataFrame) -> None:
        """Delete the files backing `dfs` before the block exits. DataFrames not returned by `store` are ignored."""
        released_ids = {id(df) for df in dfs}
        for df, path in self._made:
            if id(df) in released_ids:
                path.remove()
        self._made = [
            (df, path) for df, path in self._made if id(df) not in released_ids
        ]


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    SharedPath(df.sparkSession, path).remove_on_exit()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _reads_from(spark: SparkSession, source: Source, folder: str) -> bool:
    if isinstance(source, Folder):
        return SharedPath(spark, source).uri() == folder
    folder_prefix = urlparse(folder).path.rstrip("/") + "/"
    input_files = (file for df in source.values() for file in df.inputFiles())
    return any(
        unquote(urlparse(file).path).startswith(folder_prefix) for file in input_files
    )
