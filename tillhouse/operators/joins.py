"""Join helpers that handle skewed keys and lookup tables too large to broadcast."""

import json
from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, from_json, lit, pmod, xxhash64

from tillhouse.functions.masks import (
    MASK_BYTES,
    is_in_bitmap,
    bitmap_agg,
    bitmap_bucket,
)
from tillhouse.model import FACTS
from tillhouse.operators.sizes import estimate_memory_bytes, estimate_stored_bytes
from tillhouse.operators.slicing import hash_keys, hot_keys, plan_slices

BROADCAST_BYTES = "spark.tillhouse.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 1024**2

Sampler = Callable[[], DataFrame]
"""A callable that returns a `SlicePlan` sample on demand."""


def make_sampler(df: DataFrame) -> Sampler:
    """Return a cached sampler for `df`, which should be a plain scan. Rows are counted only on the first call."""
    return cache(lambda: plan_slices(df).sample)


def fits_broadcast(table: DataFrame, pieces: int = 1) -> bool:
    """Return whether `table` fits in `spark.tillhouse.broadcastBytes` of memory, per partition if split into `pieces`.

    The table is not scanned if its file size alone exceeds the limit.
    """
    limit = get_broadcast_limit(table.sparkSession) * pieces
    return (
        estimate_stored_bytes(table) <= limit and estimate_memory_bytes(table) <= limit
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    sample: Sampler | None = None,
) -> DataFrame:
    """Inner, left or anti join `df` to a materialized `lookup` on `key`, handling skew with `prepare_skew_join`."""
    df, lookup, join_keys = prepare_skew_join(df, lookup, key, sample)
    return df.join(lookup, join_keys, how).drop("_salt")


def filter_existing_keys(
    df: DataFrame, table: DataFrame, key: str, sample: Sampler | None = None
) -> DataFrame:
    """Return the rows of `df` whose integer `key` exists in `table`. The key must be unique in `table`.

    Key sets too large to broadcast usually still fit as bitmaps of up to 64 keys per row, which avoids shuffling `df`.
    """
    keys = table.select(key)
    if not fits_broadcast(keys):
        bitmaps = keys.groupBy(bitmap_bucket(key).alias("_run")).agg(
            bitmap_agg(key).alias("_mask")
        )
        if bitmaps.count() * MASK_BYTES <= get_broadcast_limit(table.sparkSession):
            return df.join(
                broadcast(bitmaps),
                (bitmap_bucket(key) == col("_run")) & is_in_bitmap(key, "_mask"),
                "left_semi",
            )
    return join_lookup(df, keys, key, sample=sample)


def prepare_skew_join(
    df: DataFrame, lookup: DataFrame, key: str, sample: Sampler | None = None
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both join inputs and the join keys, prepared so that no task receives all rows of a hot key.

    A small lookup is broadcast. Otherwise each hot key, including null, is salted with one `_salt` value per slice
    its rows fill, and only the lookup rows for hot keys are replicated. Adaptive query execution can miss this skew
    because it measures compressed bytes, and the rows of a hot key compress best.

    Pass `sample` to avoid sampling `df` when it is expensive to compute.
    """
    if fits_broadcast(lookup):
        return df, broadcast(lookup), [key]
    if df.isStreaming:
        return df, lookup, [key]
    spark, join_keys = df.sparkSession, [key]
    # If each lookup partition is small, a shuffle hash join avoids sorting the rows.
    use_hash_join = fits_broadcast(
        lookup, pieces=int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    if salt_counts := hot_keys((sample or make_sampler(df))(), join_keys):
        df = _with_salt(
            df,
            key,
            salt_counts,
            pmod(_row_hash(df), expr("coalesce(_salts, 1)")).cast("int"),
        )
        lookup = _with_salt(
            lookup,
            key,
            salt_counts,
            expr("explode(sequence(0, coalesce(_salts, 1) - 1))"),
        )
        join_keys.append("_salt")
    return df, lookup.hint("shuffle_hash" if use_hash_join else "merge"), join_keys


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, so null matches null. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum in-memory size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES, str(_DEFAULT_BROADCAST_BYTES)))


def _row_hash(df: DataFrame) -> Column:
    """Return a partition-independent row hash. Uses a fact table's key if present, to avoid reading other columns."""
    fact_keys = [fact.key for fact in FACTS if fact.key in df.columns]
    hashable_columns = [
        f"`{name.replace('`', '``')}`"
        for name, data_type in df.dtypes
        if "map<" not in data_type
    ]
    return xxhash64(*(fact_keys or hashable_columns))


def _with_salt(
    df: DataFrame, key: str, salt_counts: Mapping[int, int], salt: Column
) -> DataFrame:
    entries = json.dumps(
        [
            {"_hot": key_hash, "_salts": num_salts}
            for key_hash, num_salts in salt_counts.items()
        ]
    )
    hot_keys_df = df.sparkSession.tvf.inline(
        from_json(lit(entries), "array<struct<_hot: bigint, _salts: int>>")
    )
    joined = df.join(broadcast(hot_keys_df), hash_keys([key]) == col("_hot"), "left")
    return joined.withColumn("_salt", salt).drop("_hot", "_salts")
