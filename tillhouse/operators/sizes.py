"""Estimates of a table's size on disk and in memory."""

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, to_json
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_BYTES_PER_ROW = 24
_BYTES_PER_VALUE = 8


def estimate_stored_bytes(table: DataFrame) -> int:
    """Return the planner's size estimate: for a stored table, the selected columns' share of the compressed files."""
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def estimate_memory_bytes(table: DataFrame) -> int:
    """Estimate the size of `table` as an in-memory hash table, from its row count and actual value lengths.

    This scans the table, because repetitive text can be a hundred times larger in memory than on disk. The result is
    cached until the input files change.
    """
    return _measure_memory_bytes(_PlanCacheKey(table))


class _PlanCacheKey:
    """Cache key that compares equal for DataFrames with equivalent plans and the same input files."""

    def __init__(self, table: DataFrame):
        self.table = table
        self._hash = hash(
            (table.semanticHash(), estimate_stored_bytes(table), *table.inputFiles())
        )

    def __hash__(self) -> int:
        return self._hash

    def __eq__(self, other: object) -> bool:
        return hash(self) == hash(other)


@lru_cache(maxsize=256)
def _measure_memory_bytes(identity: _PlanCacheKey) -> int:
    # The cache must not hold a reference to the plan, or Spark could never clean up its shuffle files.
    table, identity.table = identity.table, None
    fixed_row_bytes = lit(_BYTES_PER_ROW + _BYTES_PER_VALUE * len(table.columns)).cast(
        "bigint"
    )
    [[total_bytes]] = table.agg(
        F.sum(sum(map(_value_length, table.schema), fixed_row_bytes))
    ).collect()
    return total_bytes or 0


def _value_length(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        return coalesce(octet_length(field.name), lit(0))
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        return coalesce(octet_length(to_json(field.name)), lit(0))
    return lit(0)
