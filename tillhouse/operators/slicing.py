"""Planning of task-sized table slices, and detection of hot keys that fill a slice or more.

Sampling only affects how rows are distributed across tasks, never the results.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, explode, lit, xxhash64

_SAMPLES_PER_SLICE = 20
_SLICES_PER_CORE = 4
_MIN_ROWS_PER_SLICE = 1_000
_TARGET_ROWS_PER_SLICE = 2_000_000
_MAX_SLICES = 50_000


@dataclass(frozen=True)
class SlicePlan:
    """The number of slices, and a sample of about twenty rows per slice."""

    slices: int
    sample: DataFrame


def plan_slices(
    rows: DataFrame,
    slices: int | None = None,
    weight: str | None = None,
    row_count: int | None = None,
) -> SlicePlan:
    """Count `rows` and, unless `slices` is given, choose enough slices to saturate the cluster and keep each small.

    `weight` names a column giving the number of rows each row represents; rows are repeated in the sample in
    proportion to it. Pass `row_count`, if known, to avoid a scan.
    """
    if row_count is None:
        row_count = (
            rows.count()
            if weight is None
            else (rows.agg(F.sum(weight)).first()[0] or 0)
        )
    if slices is None:
        cores = rows.sparkSession.sparkContext.defaultParallelism
        target_slices = max(
            _SLICES_PER_CORE * cores, math.ceil(row_count / _TARGET_ROWS_PER_SLICE)
        )
        slices = max(
            1, min(target_slices, row_count // _MIN_ROWS_PER_SLICE, _MAX_SLICES)
        )
    sample_fraction = min(1.0, slices * _SAMPLES_PER_SLICE / max(row_count, 1))
    if weight is None:
        return SlicePlan(slices, rows.sample(fraction=sample_fraction, seed=0))
    repeat_count = (col(weight) * sample_fraction).cast("int")
    return SlicePlan(
        slices, rows.withColumn(weight, explode(array_repeat(lit(1), repeat_count)))
    )


def hash_keys(keys: Sequence[str]) -> Column:
    """Hash `keys` columns of any type into one integer. A rare collision only causes a key to be treated as hot."""
    return xxhash64(*keys)


def hot_keys(sample: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each hot key's `hash_keys` value to the number of slices it fills, estimated from a `SlicePlan` sample.

    A hot key fills at least one slice, so the slice count roughly bounds the result and keeps it small for any table.
    """
    hot_key_counts = (
        sample.groupBy(hash_keys(keys))
        .count()
        .filter(col("count") >= _SAMPLES_PER_SLICE)
    )
    return {
        key_hash: math.ceil(count / _SAMPLES_PER_SLICE)
        for key_hash, count in sorted(hot_key_counts.collect())
    }
