"""Sparse incidence matrix of documents by word n-grams, pruned to entries that can contribute to a Jaccard link.

One shuffle transposes the matrix to group entries by column, and a much smaller one regroups them by row:

- Columns with a single document cannot contribute to an overlap and are dropped.
- Columns with identical document sets, such as those of a shared passage, are merged into one weighted column.
- The high bits of a column id encode its frequency, so sorting a row by column id puts its rarest columns first.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import md5, struct, to_json, unhex

from tillhouse.llm.arrays import (
    to_list_array,
    flatten_lists,
    lookup_sorted,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    splitmix64,
)
from tillhouse.llm.batches import Columns, map_batches, map_groups
from tillhouse.llm.buckets import BucketPlan, group_by_bucket, plan_buckets
from tillhouse.llm.words import TokenizedBatch

_SIGNATURE_BITS = 56
_MIN_HOT_LEVEL = 64


def is_similar(overlap, summed_sizes, threshold: Fraction):
    """Return whether the Jaccard similarity is at least `threshold`, without rounding. Accepts columns or arrays."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= summed_sizes * threshold.numerator
    )


def summarize_shingle_sets(texts_df: DataFrame, shingle_words: int) -> DataFrame:
    """Return each document's `n_shingles` and a 128-bit `digest` of its shingle set (null if the set is empty)."""

    def summarize_batch(batch: pa.RecordBatch) -> Columns:
        shingles, counts = _hash_shingles(batch["text"], shingle_words)
        shingle_sets = np.split(shingles, counts_to_offsets(counts)[1:-1])
        digests = [
            xxhash.xxh3_128_digest(hashes.tobytes()) if len(hashes) else None
            for hashes in shingle_sets
        ]
        return {"doc_id": batch["doc_id"], "n_shingles": counts, "digest": digests}

    return map_batches(
        texts_df, summarize_batch, "doc_id bigint, n_shingles bigint, digest binary"
    )


def build_incidence_rows(
    texts_df: DataFrame,
    selected_df: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    bucket_size: int,
) -> DataFrame:
    """Build matrix rows for the documents in `selected_df` that share enough shingles to form a link.

    `selected_df` has `doc_id`, `n_shingles` and `copies`. Each output row holds its `columns` and their `weights`;
    `shape` is a digest of both and of its `size`. For prefix filtering, the first column shared by two linked rows is
    within the first `n_probe` columns of both and the first `n_index` of the smaller row. Similar rows tend to have
    the same blocking key, `block`.
    """
    buckets = plan_buckets(
        texts_df, lambda batch: _hash_shingles(batch, shingle_words)[0], bucket_size
    )

    def bucket_by_shingle(batch: pa.RecordBatch) -> Columns:
        shingles, counts = _hash_shingles(batch["text"], shingle_words)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), counts)
        return group_by_bucket(
            buckets.of(shingles, doc_ids), shingles=shingles, doc_ids=doc_ids
        )

    def bucket_by_document(batch: pa.RecordBatch) -> Columns:
        bucket = splitmix64(batch["doc_id"].to_numpy()) % buckets.count
        return group_by_bucket(
            bucket,
            wanted=batch["doc_id"],
            sizes=batch["n_shingles"],
            copies=batch["copies"],
        )

    entries_df = map_batches(
        texts_df,
        bucket_by_shingle,
        "bucket int, shingles array<bigint>, doc_ids array<bigint>",
    )
    shared_df = map_groups(
        entries_df,
        ["bucket"],
        partial(_find_shared_entries, buckets=buckets),
        "bucket int, doc_ids array<bigint>, columns array<bigint>, weights array<int>",
    )
    metadata_df = map_batches(
        selected_df,
        bucket_by_document,
        "bucket int, wanted array<bigint>, sizes array<bigint>, copies array<bigint>",
    )
    rows_df = map_groups(
        shared_df.unionByName(metadata_df, allowMissingColumns=True),
        ["bucket"],
        partial(_assemble_rows, threshold=threshold),
        "doc_id bigint, size bigint, copies bigint, block bigint, n_probe int, n_index int, "
        "columns array<bigint>, weights array<int>",
    )
    row_digest = unhex(md5(to_json(struct("size", "columns", "weights"))))
    return rows_df.filter("n_probe > 0").withColumn("shape", row_digest)


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each text's distinct shingles, and the number of hashes per text."""
    words = TokenizedBatch(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - shingle_words + 1, np.minimum(words.counts, 1))
    hashes = words.gram_hashes(shingle_words)[concat_ranges(words.first, counts)]
    text_idx = parent_indices(counts)
    for text_hashes in np.split(hashes, counts_to_offsets(counts)[1:-1]):
        text_hashes.sort()
    distinct_idx = run_starts(text_idx, hashes)
    return hashes[distinct_idx], np.bincount(
        text_idx[distinct_idx], minlength=len(texts)
    )


def _find_shared_entries(bucket: pa.Table, buckets: BucketPlan) -> Columns:
    """Return a bucket's entries for columns shared by multiple documents, re-bucketed by document."""
    shingles = flatten_lists(bucket["shingles"])
    order = np.argsort(shingles)
    shingles = shingles[order]
    doc_ids = flatten_lists(bucket["doc_ids"])[order]
    starts = run_starts(shingles)
    counts = np.diff(starts, append=len(shingles))
    n_slices = buckets.slices_of(shingles[starts])
    is_shared = (counts > 1) | (n_slices > 1)
    starts = starts[is_shared]
    counts = counts[is_shared]
    n_slices = n_slices[is_shared]
    doc_ids = doc_ids[concat_ranges(starts, counts)]

    # A bucket holds only one slice of a hot column, so its signature comes from the shingle, not the document set.
    signature = np.where(
        n_slices > 1,
        shingles[starts],
        np.add.reduceat(splitmix64(doc_ids), counts_to_offsets(counts)[:-1]),
    )
    freq_level = np.where(
        n_slices > 1, _MIN_HOT_LEVEL + np.log2(n_slices), np.log2(counts)
    ).astype(np.int64)
    columns = np.repeat(
        freq_level << _SIGNATURE_BITS | signature & (1 << _SIGNATURE_BITS) - 1, counts
    )
    doc_ids, columns, weights = _sum_duplicate_entries(
        doc_ids, columns, np.ones(len(columns), np.int64)
    )
    return group_by_bucket(
        splitmix64(doc_ids) % buckets.count,
        doc_ids=doc_ids,
        columns=columns,
        weights=weights,
    )


def _assemble_rows(bucket: pa.Table, threshold: Fraction) -> Columns:
    selected_ids = flatten_lists(bucket["wanted"])
    doc_ids = flatten_lists(bucket["doc_ids"])
    order = np.argsort(selected_ids)
    row_idx = lookup_sorted(doc_ids, selected_ids[order], order, default=-1)
    is_selected = row_idx >= 0
    row_idx, columns, weights = _sum_duplicate_entries(
        row_idx[is_selected],
        flatten_lists(bucket["columns"])[is_selected],
        flatten_lists(bucket["weights"])[is_selected],
    )
    starts = run_starts(row_idx)
    counts = np.diff(starts, append=len(row_idx))
    sizes = flatten_lists(bucket["sizes"])[row_idx]
    cumulative_weights = counts_to_offsets(weights)
    suffix_weights = (
        np.repeat(cumulative_weights[starts + counts], counts) - cumulative_weights[:-1]
    )

    def count_prefix_columns(ratio: Fraction) -> np.ndarray:
        """Count the leading columns of each row that could start an overlap covering `ratio` of its shingles."""
        return np.add.reduceat(
            suffix_weights * ratio.denominator >= sizes * ratio.numerator,
            starts,
            dtype=np.int64,
        )

    # The blocking key is a MinHash of the columns near the row's median frequency, excluding edits and boilerplate.
    freq_level = columns >> _SIGNATURE_BITS
    median_idx = starts + np.maximum(count_prefix_columns(Fraction(1, 2)) - 1, 0)
    is_near_median = np.abs(freq_level - np.repeat(freq_level[median_idx], counts)) <= 1
    return {
        "doc_id": selected_ids[row_idx[starts]],
        "size": sizes[starts],
        "copies": flatten_lists(bucket["copies"])[row_idx[starts]],
        "block": np.minimum.reduceat(
            np.where(is_near_median, splitmix64(columns), np.iinfo(np.int64).max),
            starts,
        ),
        "n_probe": count_prefix_columns(threshold),
        "n_index": count_prefix_columns(2 * threshold / (1 + threshold)),
        "columns": to_list_array(columns, counts),
        "weights": to_list_array(weights, counts),
    }


def _sum_duplicate_entries(
    rows: np.ndarray, columns: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort entries by row and column, and sum the weights of entries with the same coordinates."""
    order = np.lexsort((columns, rows))
    starts = run_starts(rows[order], columns[order])
    return (
        rows[order[starts]],
        columns[order[starts]],
        np.add.reduceat(weights[order], starts),
    )
