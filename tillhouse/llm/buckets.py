"""Hash-partition entries emitted by documents, such as n-grams, into buckets by 64-bit key.

An entry is much smaller than a Spark row, so each batch emits one row of arrays per bucket. The bucket count scales
with the corpus so that each bucket fits in a task, and hot keys are salted across several buckets. Both the count
and the hot keys are estimated from a sample, which only affects partitioning and never changes results.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, desc

from tillhouse.llm.arrays import to_list_array, lookup_sorted, run_starts, splitmix64
from tillhouse.llm.batches import Columns, map_batches
from tillhouse.sources.storage import Scratch

_SAMPLED_DOCUMENTS = 1_000
_SAMPLES_PER_SLICE = 10
_SLICES_PER_BUCKET = 4
_MAX_HOT_KEYS = 500_000


@dataclass(frozen=True)
class BucketPlan:
    """The bucket count, the hot keys in ascending order, and the number of salted slices for each hot key."""

    count: int
    hot_keys: np.ndarray
    hot_slices: np.ndarray

    def slices_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the number of slices per key: 1 for unsalted keys, more for hot keys."""
        return lookup_sorted(keys, self.hot_keys, self.hot_slices, default=1)

    def of(self, keys: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Return the bucket id of each entry, using `salts` to spread hot keys across buckets."""
        return splitmix64(keys + splitmix64(salts) % self.slices_of(keys)) % self.count


def plan_buckets(
    df: DataFrame, extract_keys: Callable[[pa.Array], np.ndarray], bucket_size: int
) -> BucketPlan:
    """Plan buckets of up to roughly `bucket_size` entries for the keys that `extract_keys` returns from `text`.

    At most the 500,000 hottest keys (8 MB) are sent to tasks. Other keys are not salted but are still fully counted.
    """
    min_fraction = _SAMPLES_PER_SLICE * _SLICES_PER_BUCKET / bucket_size
    fraction = min(1.0, max(_SAMPLED_DOCUMENTS / max(df.count(), 1), min_fraction))
    with Scratch() as scratch:
        sample_df = df.select("text").sample(fraction=fraction, seed=0)
        keys_df = scratch.store(
            map_batches(
                sample_df,
                lambda batch: {"key": extract_keys(batch["text"])},
                "key bigint",
            )
        )
        num_sampled = keys_df.count()
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_buckets = max(
            num_partitions, math.ceil(num_sampled / fraction / bucket_size)
        )
        slice_size = max(
            _SAMPLES_PER_SLICE, num_sampled / num_buckets / _SLICES_PER_BUCKET
        )
        slices_df = (
            keys_df.groupBy("key")
            .agg(ceil(F.count("*") / slice_size).alias("slices"))
            .filter("slices > 1")
        )
        hot_keys = (
            slices_df.orderBy(desc("slices"), "key")
            .limit(_MAX_HOT_KEYS)
            .toArrow()
            .sort_by("key")
        )
    return BucketPlan(
        num_buckets, hot_keys["key"].to_numpy(), hot_keys["slices"].to_numpy()
    )


def group_by_bucket(
    bucket_ids: np.ndarray, **columns: np.ndarray | pa.Array
) -> Columns:
    """Return one row per non-empty bucket, collecting the values of each of `columns` into an array."""
    # Downcast because NumPy sorts narrow integer types in linear time.
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    starts = run_starts(bucket_ids[order])
    counts = np.diff(starts, append=len(order))
    arrays = {
        name: to_list_array(values.take(order), counts)
        for name, values in columns.items()
    }
    return {"bucket": bucket_ids[order[starts]], **arrays}
