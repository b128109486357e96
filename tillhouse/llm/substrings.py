"""Exact substring deduplication using seed-and-extend matching.

1. Seed. Winnowing selects one anchor in every window of the threshold length. Selection depends only on content, so
   identical windows have the same anchor at the same offset. Documents are joined on anchor hashes, and anchors that
   occur only once are dropped.
2. Extend. The remaining seeds are shuffled with their context and extended word by word in both directions. All
   occurrences of an anchor are extended together, as equivalence classes that split where words differ, which avoids
   pairwise comparisons.
3. Chain. Matches that reach the threshold and overlap within a document are merged into maximal repeats.

Hashes are only used to co-locate seeds. Every match is verified against the actual words.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, row_number, struct, when

from tillhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_string_buffers,
    flatten_lists,
    is_ascii_space,
    list_lengths,
    counts_to_offsets,
    parent_indices,
    run_starts,
)
from tillhouse.llm.batches import (
    Columns,
    map_batches,
    map_groups,
    with_computed_columns,
)
from tillhouse.llm.buckets import BucketPlan, group_by_bucket, plan_buckets
from tillhouse.llm.tables import deduplicate_by_id, select_texts
from tillhouse.llm.words import TokenizedBatch

_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, repeats array<struct<start: int, stop: int>>"


@dataclass(frozen=True)
class _MatchLengths:
    """The minimum repeat length (`window`) and the anchor length, in words."""

    window: int
    anchor: int

    @property
    def reach(self) -> int:
        return self.window - self.anchor


class _Seeds:
    """The winnowed anchors of a batch, each with its starting word index (`at`) and the windows that selected it."""

    def __init__(self, texts: pa.Array, size: _MatchLengths):
        self.words = TokenizedBatch(texts)
        hashes = self.words.gram_hashes(size.anchor)
        window_starts = self.words.gram_starts(size.window)
        min_offsets = sliding_window_view(
            np.pad(hashes, (0, size.reach + 1)), size.reach + 1
        ).argmin(axis=1)
        anchor_starts = window_starts + min_offsets[window_starts]
        run_offsets = run_starts(anchor_starts)
        self.at = anchor_starts[run_offsets]
        self.first_window = window_starts[run_offsets]
        self.n_windows = np.diff(run_offsets, append=len(anchor_starts))
        self.hashes, self.owner = hashes[self.at], self.words.owner[self.at]
        self.positions = self.at - self.words.first[self.owner]


def remove_repeats(
    documents: DataFrame,
    min_words: int = 20,
    anchor_words: int = 8,
    task_seeds: int = 100_000,
) -> DataFrame:
    """Remove every sequence of `min_words` words that has an earlier occurrence from `text`, and add removal stats.

    An occurrence is earlier if it is in a document with a smaller id, or starts earlier in the same document. All
    sequences are compared against the original input. `n_words` and `n_removed` are word counts, and `repeats` holds
    the maximal removed spans as word offsets, with `stop` exclusive. Each word is removed along with its trailing
    whitespace; the rest of the text is preserved.

    Null, empty and short texts are unchanged, and a fully duplicated text is kept as a row with no words. Rows with a
    null id are dropped, and the rest are deduplicated by id. Long texts are not truncated, existing columns with the
    output names are overwritten, and empty input returns no rows. `anchor_words` and `task_seeds` (the number of
    seeds a task holds at a time) affect only performance.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("an anchor needs at least one word, and at most `min_words`")
    documents = deduplicate_by_id(documents)
    texts = select_texts(documents)
    size = _MatchLengths(min_words, anchor_words)
    buckets = plan_buckets(texts, lambda batch: _Seeds(batch, size).hashes, task_seeds)

    # Both joins reuse the same shuffle of `texts`.
    seeds = map_batches(
        texts.join(
            _find_shared_seeds(texts, size, buckets).hint("merge"), "doc_id", "left"
        ),
        partial(_extract_seed_contexts, size=size, buckets=buckets),
        "bucket int, doc_ids array<bigint>, positions array<int>, leads array<smallint>, split array<boolean>, "
        "contexts array<string>",
    )
    extend = partial(_extend_seeds, size=size)
    matches = map_groups(
        seeds,
        ["bucket"],
        extend,
        "doc_id bigint, start int, stop int, unsettled string",
    )
    matches_by_doc = (
        _drop_first_occurrences(matches)
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "stop")).alias("matches"))
    )
    deduplicated = with_computed_columns(
        texts.join(matches_by_doc.hint("merge"), "doc_id", "left"),
        ["text", "matches"],
        _remove_repeats,
        _RESULT_SCHEMA,
    )
    deduplicated = deduplicated.drop("matches")
    passthrough = documents.drop(*deduplicated.columns[1:])
    return (
        deduplicated
        if len(passthrough.columns) == 1
        else passthrough.hint("merge").join(deduplicated, "doc_id")
    )


def _find_shared_seeds(
    texts: DataFrame, size: _MatchLengths, buckets: BucketPlan
) -> DataFrame:
    """Return each document's repeated anchor `positions`. Hot anchors are assumed to repeat and skip this shuffle."""

    def bucket_by_anchor(batch: pa.RecordBatch) -> Columns:
        seeds = _Seeds(batch["text"], size)
        is_unsplit = buckets.slices_of(seeds.hashes) == 1
        anchors = seeds.hashes[is_unsplit]
        doc_ids = batch["doc_id"].to_numpy()[seeds.owner[is_unsplit]]
        return group_by_bucket(
            buckets.of(anchors, doc_ids),
            anchors=anchors,
            doc_ids=doc_ids,
            positions=seeds.positions[is_unsplit],
        )

    def filter_repeated_anchors(bucket: pa.Table) -> Columns:
        anchor_codes = _factorize(flatten_lists(bucket["anchors"]))
        is_repeated = np.bincount(anchor_codes)[anchor_codes] > 1
        return {
            "doc_id": flatten_lists(bucket["doc_ids"])[is_repeated],
            "position": flatten_lists(bucket["positions"])[is_repeated],
        }

    schema = (
        "bucket int, anchors array<bigint>, doc_ids array<bigint>, positions array<int>"
    )
    shared_seeds = map_groups(
        map_batches(texts, bucket_by_anchor, schema),
        ["bucket"],
        filter_repeated_anchors,
        "doc_id bigint, position int",
    )
    return shared_seeds.groupBy("doc_id").agg(
        collect_list("position").alias("positions")
    )


def _extract_seed_contexts(
    batch: pa.RecordBatch, size: _MatchLengths, buckets: BucketPlan
) -> Columns:
    """Return shared seeds with the text of the windows that selected them. `leads` counts words before the anchor."""
    seeds = _Seeds(batch["text"], size)
    is_shared = np.zeros(len(seeds.words.owner), bool)
    is_shared[
        np.repeat(seeds.words.first, list_lengths(batch["positions"]))
        + flatten_lists(batch["positions"])
    ] = True
    is_split = buckets.slices_of(seeds.hashes) > 1
    is_candidate = is_shared[seeds.at] | is_split
    doc_ids = batch["doc_id"].to_numpy()[seeds.owner[is_candidate]]
    positions = seeds.positions[is_candidate]
    return group_by_bucket(
        buckets.of(seeds.hashes[is_candidate], doc_ids + positions),
        doc_ids=doc_ids,
        positions=positions,
        leads=(seeds.at - seeds.first_window)[is_candidate],
        split=is_split[is_candidate],
        contexts=seeds.words.joined(
            seeds.first_window[is_candidate],
            seeds.n_windows[is_candidate] + size.window - 1,
        ),
    )


def _extend_seeds(bucket: pa.Table, size: _MatchLengths) -> Columns:
    """Extend each seed to the span covered by its threshold-length matches with earlier seeds.

    The seeds of a hot anchor are salted across several buckets. The first occurrence of a window in each of them is
    emitted with its text in `unsettled`, so it can be compared with the first occurrences from the other buckets.
    """
    doc_ids = flatten_lists(bucket["doc_ids"])
    positions = flatten_lists(bucket["positions"])
    order = np.lexsort((positions, doc_ids))
    doc_ids = doc_ids[order]
    positions = positions[order]
    n_before = flatten_lists(bucket["leads"])[order]
    is_split = flatten_lists(bucket["split"])[order]
    words = TokenizedBatch(pc.list_flatten(bucket["contexts"]).combine_chunks())
    word_codes = _factorize(words.values)
    anchor_starts = words.first[order] + n_before
    n_after = words.counts[order] - n_before - size.anchor

    def refine_classes(classes: np.ndarray, offset: int) -> np.ndarray:
        # Offsets outside a seed's context read another seed's words, but those windows are filtered out below.
        return _factorize(
            classes << 32 | word_codes.take(anchor_starts + offset, mode="clip")
        )

    anchor_classes = np.zeros(len(order), np.int64)
    for offset in range(size.anchor):
        anchor_classes = refine_classes(anchor_classes, offset)
    left_classes = [anchor_classes]
    right_classes = [anchor_classes]
    for step in range(size.reach):
        left_classes.append(refine_classes(left_classes[-1], -1 - step))
        right_classes.append(refine_classes(right_classes[-1], size.anchor + step))

    max_left = np.full(len(order), -1)
    max_right = np.full(len(order), -1)
    unresolved_seeds, unresolved_lefts = [], []
    for left in range(size.reach + 1):
        right = size.reach - left
        eligible = np.flatnonzero((n_before >= left) & (n_after >= right))
        is_first = _is_first_occurrence(
            _factorize(
                left_classes[left][eligible] << 32 | right_classes[right][eligible]
            )
        )
        matched = eligible[~is_first]
        max_left[matched], max_right[matched] = left, np.maximum(
            max_right[matched], right
        )
        unresolved_seeds.append(eligible[is_first & is_split[eligible]])
        unresolved_lefts.append(np.full(len(unresolved_seeds[-1]), left))

    matched = np.flatnonzero(max_left >= 0)
    unresolved = np.concatenate(unresolved_seeds)
    lefts = np.concatenate(unresolved_lefts)
    seeds = np.concatenate([matched, unresolved])
    windows = words.joined(
        anchor_starts[unresolved] - lefts, np.full(len(lefts), size.window)
    )
    return {
        "doc_id": doc_ids[seeds],
        "start": positions[seeds] - np.concatenate([max_left[matched], lefts]),
        "stop": positions[seeds]
        + size.anchor
        + np.concatenate([max_right[matched], size.reach - lefts]),
        "unsettled": pa.concat_arrays([pa.nulls(len(matched), windows.type), windows]),
    }


def _factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as integer codes, numbered from 0 in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _drop_first_occurrences(matches: DataFrame) -> DataFrame:
    """Drop the globally first occurrence of each `unsettled` window. Each group has at most one row per salt value."""
    is_resolved = col("unsettled").isNull()
    window_spec = Window.partitionBy(
        "unsettled", when(is_resolved, col("doc_id"))
    ).orderBy("doc_id", "start")
    return matches.withColumn("turn", row_number().over(window_spec)).filter(
        is_resolved | (col("turn") > 1)
    )


def _remove_repeats(batch: pa.RecordBatch) -> Columns:
    """Merge each text's matches into maximal repeats and delete the corresponding byte ranges."""
    data, offsets = get_string_buffers(batch["text"])
    is_space = is_ascii_space(data)
    follows_boundary = np.concatenate([[True], is_space])
    follows_boundary[offsets] = True
    word_starts = np.flatnonzero(follows_boundary[:-1] & ~is_space)
    first_word = np.searchsorted(word_starts, offsets)

    # Pad each text with one extra slot so that repeats in adjacent texts are not merged.
    padded_offsets = first_word + np.arange(len(first_word))
    matches = pc.list_flatten(batch["matches"])
    base = padded_offsets[parent_indices(list_lengths(batch["matches"]))]
    start_counts, stop_counts = (
        np.bincount(base + bounds.to_numpy(), minlength=padded_offsets[-1])
        for bounds in matches.flatten()
    )
    edges = np.flatnonzero(
        np.diff(np.cumsum(start_counts - stop_counts) > 0, prepend=False)
    )
    row_idx = np.searchsorted(padded_offsets, edges[::2], side="right") - 1
    start = edges[::2] - padded_offsets[row_idx]
    stop = edges[1::2] - padded_offsets[row_idx]

    start_byte = word_starts[first_word[row_idx] + start]
    stop_byte = np.minimum(
        np.append(word_starts, len(data))[first_word[row_idx] + stop],
        offsets[row_idx + 1],
    )
    segment_lengths = np.diff(
        np.column_stack([start_byte, stop_byte]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)

    def sum_by_row(weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(row_idx, weights, batch.num_rows).astype(np.int64)

    cleaned_texts = to_binary_array(
        data[keep_mask], offsets - counts_to_offsets(sum_by_row(stop_byte - start_byte))
    ).view(pa.large_string())
    return {
        "text": pc.if_else(batch["text"].is_null(), None, cleaned_texts),
        "n_words": np.diff(first_word),
        "n_removed": sum_by_row(stop - start),
        "repeats": to_list_array(
            pa.StructArray.from_arrays([start, stop], ["start", "stop"]), sum_by_row()
        ),
    }
