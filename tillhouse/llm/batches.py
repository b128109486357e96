"""Run NumPy and Arrow code in Spark tasks, with batches sized in bytes to handle long texts."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import run_starts
from tillhouse.llm.expressions import with_struct_fields

BATCH_BYTES = 2 * 1024**2
ARROW_MAX_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, pa.Array | np.ndarray | Sequence]
"""Mapping from column name to values for one batch."""


def map_batches(
    rows: DataFrame, compute: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `compute` to each Arrow batch of `rows`."""
    spark_schema, arrow_schema = _prepare_arrow_transfer(rows.sparkSession, schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(compute(batch), arrow_schema)
            for batch in _split_batches(batches)
        )

    return rows.mapInArrow(process_batches, spark_schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Group `rows` by `keys` and apply `compute` to each group. The caller must bound the group size."""
    spark_schema, arrow_schema = _prepare_arrow_transfer(rows.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(compute(group), arrow_schema)])

    return rows.groupBy(*keys).applyInArrow(process_group, spark_schema)


def with_computed_columns(
    rows: DataFrame,
    input_cols: Sequence,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Add the columns returned by `compute` to each row. Only `input_cols` are serialized to the Python worker."""
    spark_schema, arrow_schema = _prepare_arrow_transfer(rows.sparkSession, schema)

    def process_batches(struct_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _split_batches(
            map(pa.RecordBatch.from_struct_array, struct_arrays)
        ):
            yield _to_record_batch(compute(batch), arrow_schema).to_struct_array()

    return with_struct_fields(
        rows,
        arrow_udf(process_batches, spark_schema)(struct(*input_cols)),
        spark_schema.names,
    )


def _prepare_arrow_transfer(
    spark: SparkSession, schema: str
) -> tuple[StructType, pa.Schema]:
    """Parse `schema` and configure the session for Arrow transfers to Python workers.

    Sets a small batch size limit unless one is already configured, because the JVM and the worker each hold several
    off-heap copies of a batch. Also adds the package root to the workers' PYTHONPATH in case it is not installed.
    """
    if spark.conf.get(ARROW_MAX_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_MAX_BYTES_KEY, str(BATCH_BYTES))
    environment = spark.sparkContext.environment
    package_root = str(Path(__file__).resolve().parents[2])
    existing_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    environment["PYTHONPATH"] = os.pathsep.join(
        dict.fromkeys([*existing_paths, package_root])
    )
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most `BATCH_BYTES` of text, plus one row."""
    for batch in batches:
        row_sizes = np.ones(batch.num_rows, np.int64)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.large_string(),
                pa.binary(),
                pa.large_binary(),
            ):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        starts = run_starts((np.cumsum(row_sizes) - row_sizes) // BATCH_BYTES)
        for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, stop - start)
    # Release unused Arrow memory because the Python worker is reused across tasks.
    pa.default_memory_pool().release_unused()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_array(values, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.RecordBatch.from_arrays(
        [to_array(columns[field.name], field.type) for field in schema], schema=schema
    )
