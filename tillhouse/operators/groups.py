"""Add group aggregates to every row without shuffling an entire skewed group to one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, lit, pmod, when

from tillhouse.operators.joins import (
    get_broadcast_limit,
    join_null_safe,
    filter_existing_keys,
)
from tillhouse.operators.slicing import hash_keys, hot_keys, plan_slices
from tillhouse.sources.storage import Scratch, materialize

# A broadcast bitmap holds 64 slots in a row of about 32 bytes.
_BITMAP_SLOTS_PER_BYTE = 2
_MAX_CANDIDATE_FRACTION = 0.25
# Sentinel slot that no hash maps to.
_ALWAYS_SET = -1


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, Column],
    slices: int | None = None,
    per_group: DataFrame | None = None,
) -> DataFrame:
    """Add each aggregate in `totals`, computed over the rows with the same `keys`. Null is treated as a regular key.

    Equivalent to `total.over(Window.partitionBy(*keys))`, which is used for non-skewed groups. Groups as large as a
    whole slice are aggregated separately and their totals broadcast-joined back, so their rows are never shuffled.
    The number of hot keys is roughly bounded by the number of slices, which limits the broadcast size.

    `df` is scanned up to five times, so it should be materialized or cheap to compute. If each group's `totals` and
    `row_count` are already materialized or cached, pass them as `per_group` to avoid three of those scans.
    """
    window = Window.partitionBy(*keys)
    window_totals = {name: total.over(window) for name, total in totals.items()}
    if per_group is None:
        slice_plan = plan_slices(df, slices)
    else:
        slice_plan = plan_slices(per_group, slices, weight="row_count")
    hot_hashes = hot_keys(slice_plan.sample, keys) if slice_plan.slices > 1 else {}
    if not hot_hashes:
        return df.withColumns(window_totals)

    is_hot = hash_keys(keys).isin(*hot_hashes)
    hot_rows = df.filter(is_hot)
    if per_group is None:
        hot_totals = broadcast(
            hot_rows.groupBy(*keys).agg(
                *(total.alias(name) for name, total in totals.items())
            )
        )
    else:
        hot_totals = broadcast(per_group.filter(is_hot).select(*keys, *totals))
    return (
        df.filter(~is_hot)
        .withColumns(window_totals)
        .unionByName(join_null_safe(hot_rows, hot_totals, keys))
    )


def find_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], include_if: Column | None = None
) -> DataFrame:
    """Return all rows with duplicate `keys`, plus possible false positives, without shuffling full rows.

    Only key hashes are counted. Each duplicate hash sets a slot in a fixed-size bitmap that is always small enough to
    broadcast, and rows whose slot is set are kept. If the bitmap is too full to be selective, all rows are returned.
    Rows matching `include_if` are also kept, which saves callers that need them a separate scan.
    """
    num_slots = max(1, _BITMAP_SLOTS_PER_BYTE * get_broadcast_limit(df.sparkSession))
    duplicate_hashes = (
        df.groupBy(hash_keys(keys).alias("hash")).count().filter("count > 1")
    )
    candidate_slots = duplicate_hashes.select(
        pmod("hash", lit(num_slots)).alias("_mark")
    ).distinct()
    slot = pmod(hash_keys(keys), lit(num_slots))
    if include_if is not None:
        candidate_slots = candidate_slots.union(
            df.sparkSession.range(_ALWAYS_SET, _ALWAYS_SET + 1, numPartitions=1)
        )
        slot = when(include_if, _ALWAYS_SET).otherwise(slot)
    with Scratch() as scratch:
        candidate_slots = scratch.store(candidate_slots)
        if candidate_slots.count() > _MAX_CANDIDATE_FRACTION * num_slots:
            return df
        hashed = df.withColumn("_mark", slot)
        return materialize(
            filter_existing_keys(hashed, candidate_slots, "_mark").select(*df.columns)
        )
