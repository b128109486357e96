"""Exact Jaccard self-join on word n-grams, computed as a blocked product of the incidence matrix and its transpose.

Exact copies are deduplicated before the multiplication, as are documents whose rows are identical once their unshared
n-grams are dropped, such as those from one template. The remaining rows are grouped into blocks of similar rows. Two
blocks are multiplied only if they pass a size filter and a prefix filter on their rarest columns. In large blocks, rows
that are guaranteed to link with each other are first split off as a clique, which is not multiplied with itself. The
blocks are then split into task-sized tiles. Each tile emits one row per linked document rather than one per pair.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import (
    flatten_lists,
    list_lengths,
    lookup_sorted,
    parent_indices,
)
from tillhouse.llm.batches import Columns, map_groups
from tillhouse.llm.cliques import find_clique_members
from tillhouse.llm.expressions import index_range
from tillhouse.llm.incidence import (
    is_similar,
    build_incidence_rows,
    summarize_shingle_sets,
)
from tillhouse.llm.tables import deduplicate_by_id, select_texts
from tillhouse.operators.components import with_component
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.storage import Scratch, materialize

_STRIP_COLUMNS = 1024
# Per-row overhead in a tile's load, measured in matrix entries, to account for that row of the product matrix.
_ROW_LOAD = 400


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    task_entries: int = 500_000,
) -> DataFrame:
    """Group near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `n_links` for each document.

    A document's shingle set holds its distinct n-grams of `shingle_words` words, with ASCII letters lowercased; a
    shorter text is a single shingle. Two documents are linked if their Jaccard similarity is at least `threshold`.
    `component_id` is the smallest id in the connected component, and `n_links` counts the directly linked documents,
    including exact copies.

    A text that is null or has no words has an empty set and no links. Rows with a null id are dropped, and the rest
    are deduplicated by id. Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    Shingles are compared by 64-bit hash. `task_entries` is the number of matrix entries that a task holds at a time
    and does not affect the result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    texts_df = select_texts(deduplicate_by_id(documents.select("doc_id", "text")))
    shingle_sets_df = materialize(summarize_shingle_sets(texts_df, shingle_words))
    with Scratch() as scratch:
        distinct_df = scratch.store(
            shingle_sets_df.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles")
            .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        )
        rows = scratch.store(
            build_incidence_rows(
                texts_df,
                distinct_df.drop("digest"),
                shingle_words,
                min_similarity,
                task_entries,
            )
        )
        linked_df = _link_rows_with_dedup(rows, min_similarity, task_entries, scratch)
        groups_df = materialize(
            distinct_df.join(linked_df, "doc_id", "left")
            .selectExpr(
                "digest",
                "coalesce(smallest, doc_id) AS smallest",
                "copies - 1 + coalesce(links, 0) AS links",
            )
            .filter("links > 0")
        )
    return join_lookup(shingle_sets_df, groups_df, "digest", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(smallest, doc_id) AS component_id",
        "coalesce(links, 0) AS n_links",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the row with the smallest id in each group from `find_near_duplicate_groups`, unchanged."""
    documents = deduplicate_by_id(documents)
    groups_df = find_near_duplicate_groups(documents, shingle_words, threshold)
    duplicates_df = materialize(
        groups_df.filter("doc_id <> component_id").select("doc_id")
    )
    return join_lookup(documents, duplicates_df, "doc_id", "left_anti")


def _link_rows_with_dedup(
    rows: DataFrame, threshold: Fraction, task_entries: int, scratch: Scratch
) -> DataFrame:
    """Like `_link_rows`, but deduplicate identical rows first. Their mutual overlap is the row's total weight."""
    dedup_keys = [
        column for column in rows.columns if column not in ("doc_id", "copies")
    ]
    distinct_df = scratch.store(
        rows.groupBy(*dedup_keys).agg(
            F.min("doc_id").alias("doc_id"), F.sum("copies").alias("copies")
        )
    )
    overlap = aggregate(
        "weights", lit(0).cast("bigint"), lambda total, weight: total + weight
    )
    linked_df = scratch.store(
        distinct_df.withColumn(
            "mutual", is_similar(overlap, 2 * col("size"), threshold)
        )
        .join(
            _link_rows(distinct_df.drop("shape"), threshold, task_entries, scratch),
            "doc_id",
            "left",
        )
        .filter("mutual OR links > 0")
        .selectExpr(
            "shape",
            "mutual",
            "copies AS together",
            "coalesce(smallest, doc_id) AS smallest",
            "links",
        )
    )
    links_expr = "coalesce(links, 0) + IF(mutual, together - copies, 0) AS links"
    members_df = join_lookup(
        rows.select("doc_id", "copies", "shape"), linked_df, "shape"
    )
    return members_df.selectExpr("doc_id", "smallest", links_expr)


def _link_rows(
    rows: DataFrame, threshold: Fraction, task_entries: int, scratch: Scratch
) -> DataFrame:
    """Return each linked row's `doc_id`, count of `links` to other rows' documents, and component's `smallest` id."""
    components_df = with_component(
        scratch.store(_compute_links(rows, threshold, task_entries, scratch))
    )
    min_ids_df = scratch.store(
        components_df.groupBy("component").agg(F.min("a").alias("smallest"))
    )
    by_doc_id = join_lookup(components_df, min_ids_df, "component").groupBy(
        col("a").alias("doc_id")
    )
    return by_doc_id.agg(
        F.min("smallest").alias("smallest"), F.sum("links").alias("links")
    )


def _compute_links(
    rows: DataFrame, threshold: Fraction, task_entries: int, scratch: Scratch
) -> DataFrame:
    """Return a partial count of `links` and a connected id `b` for each row `a`, from its clique and each tile."""

    def multiply_blocks(blocked_df: DataFrame, block_pairs_df: DataFrame) -> DataFrame:
        tiles_df = _assign_tiles(blocked_df, block_pairs_df, task_entries, scratch)
        link_tile = partial(_compute_tile_links, threshold=threshold)
        return map_groups(
            tiles_df,
            ["host", "host_slice", "guest_slice"],
            link_tile,
            "a bigint, b bigint, links bigint",
        )

    pairs_df = scratch.store(_find_candidate_block_pairs(rows, threshold, scratch))
    oversized_pairs_df = pairs_df.filter(col("host_load") > task_entries)
    if oversized_pairs_df.isEmpty():
        return multiply_blocks(rows, pairs_df)
    members_df = find_clique_members(rows, oversized_pairs_df, threshold, scratch)
    regrouped_df = scratch.store(
        rows.join(members_df, "doc_id", "left")
        .withColumn("block", coalesce("clique", "block"))
        .select(*rows.columns)
    )
    self_pairs_df = members_df.selectExpr(
        "clique AS host", "clique AS guest"
    ).distinct()
    remaining_pairs_df = scratch.store(
        _find_candidate_block_pairs(regrouped_df, threshold, scratch).join(
            self_pairs_df, ["host", "guest"], "anti"
        )
    )
    clique_links_df = members_df.selectExpr("doc_id AS a", "smallest AS b", "links")
    return multiply_blocks(regrouped_df, remaining_pairs_df).unionByName(
        clique_links_df
    )


def _find_candidate_block_pairs(
    rows: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Return the (`host`, `guest`) block pairs that may contain a link, with loads. `guest` has the smaller load."""
    block_stats_df = rows.groupBy("block").agg(
        F.sum(size("columns") + _ROW_LOAD).alias("load"),
        count("*").alias("rows"),
    )
    prefixes_df = (
        rows.select(
            "block",
            "size",
            "n_index",
            posexplode(F.slice("columns", 1, col("n_probe"))),
        )
        .groupBy("block", "col")
        .agg(
            expr("min(size) AS least"),
            expr("max(size) AS most"),
            expr("any(pos < n_index) AS indexed"),
        )
    )
    prefix_stats_df = scratch.store(prefixes_df.join(block_stats_df, "block"))
    host_df, guest_df = (
        prefix_stats_df.select("col", struct("*").alias(side))
        for side in ("host", "guest")
    )
    num = threshold.numerator
    denom = threshold.denominator
    return (
        join_lookup(host_df, guest_df, "col")
        .filter(
            "(guest.load, guest.block) < (host.load, host.block) OR guest.block = host.block AND host.rows > 1"
        )
        .filter("host.indexed OR guest.indexed")
        .filter(
            f"host.most * {denom} >= guest.least * {num} AND guest.most * {denom} >= host.least * {num}"
        )
        .select("host.block", "host.load", "host.rows", "guest.block", "guest.load")
        .toDF("host", "host_load", "host_rows", "guest", "guest_load")
        .distinct()
    )


def _assign_tiles(
    rows: DataFrame, pairs_df: DataFrame, task_entries: int, scratch: Scratch
) -> DataFrame:
    """Replicate each row to its tiles. A tile pairs a slice of a host block with a slice of all its guest blocks."""
    slice_counts_df = pairs_df.groupBy("host").agg(
        ceil(F.max("host_load") / task_entries).cast("int").alias("host_slices"),
        ceil(F.sum("guest_load") / task_entries).cast("int").alias("guest_slices"),
    )
    host_routes_df = slice_counts_df.withColumns(
        {"block": col("host"), "is_guest": lit(False)}
    )
    guest_routes_df = pairs_df.selectExpr(
        "host", "guest AS block", "true AS is_guest"
    ).join(slice_counts_df, "host")
    routed_df = join_lookup(
        rows.drop("n_probe", "n_index"),
        scratch.store(host_routes_df.unionByName(guest_routes_df)),
        "block",
    )

    def explode_slices(count_col: str, is_own_side: Column) -> Column:
        slice_id = pmod(xxhash64("doc_id"), col(count_col)).cast("int")
        return explode(
            when(is_own_side, array(slice_id)).otherwise(index_range(col(count_col)))
        )

    return (
        routed_df.withColumn(
            "host_slice", explode_slices("host_slices", ~col("is_guest"))
        )
        .withColumn("guest_slice", explode_slices("guest_slices", col("is_guest")))
        .drop("host_slices", "guest_slices")
    )


def _compute_tile_links(tile: pa.Table, threshold: Fraction) -> Columns:
    """Return the number of `links` and the smallest connected id `b` for each document `a` linked in this tile."""
    host_rows = tile.filter(pc.invert(tile["is_guest"]))
    guest_rows = tile.filter(tile["is_guest"])

    def get_column_pair(name: str) -> tuple[np.ndarray, np.ndarray]:
        return host_rows[name].to_numpy(), guest_rows[name].to_numpy()

    is_match = is_similar(
        _count_shared_shingles(host_rows, guest_rows),
        np.add.outer(*get_column_pair("size")),
        threshold,
    )
    # Pairing the host block with itself produces self-pairs and mirrored pairs, so filter those out.
    is_unique_pair = np.not_equal.outer(*get_column_pair("block")) | np.less.outer(
        *get_column_pair("doc_id")
    )
    host_idx, guest_idx = np.nonzero(is_match & is_unique_pair)

    doc_ids, row_idx, node_idx = np.unique(
        np.concatenate(get_column_pair("doc_id")),
        return_index=True,
        return_inverse=True,
    )
    copies = np.concatenate(get_column_pair("copies"))[row_idx]
    src = node_idx[host_idx]
    dst = node_idx[host_rows.num_rows + guest_idx]
    link_counts = np.bincount(src, copies[dst], len(doc_ids)) + np.bincount(
        dst, copies[src], len(doc_ids)
    )
    is_linked = link_counts > 0
    component_ids = doc_ids[_label_components(src, dst, len(doc_ids))]
    return {
        "a": doc_ids[is_linked],
        "b": component_ids[is_linked],
        "links": link_counts[is_linked].astype(np.int64),
    }


def _count_shared_shingles(host_rows: pa.Table, guest_rows: pa.Table) -> np.ndarray:
    """Count the shingles shared by each host and guest row pair, accumulating over strips of their common columns."""
    common_columns = np.intersect1d(
        flatten_lists(host_rows["columns"]), flatten_lists(guest_rows["columns"])
    )

    def iter_dense_strips(table: pa.Table):
        row_idx = parent_indices(list_lengths(table["columns"]))
        weights = flatten_lists(table["weights"])
        col_idx = lookup_sorted(
            flatten_lists(table["columns"]),
            common_columns,
            np.arange(len(common_columns)),
            default=-1,
        )
        for start in range(0, len(common_columns), _STRIP_COLUMNS):
            in_strip = (col_idx >= start) & (col_idx < start + _STRIP_COLUMNS)
            strip = np.zeros(
                (table.num_rows, min(_STRIP_COLUMNS, len(common_columns) - start))
            )
            strip[row_idx[in_strip], col_idx[in_strip] - start] = weights[in_strip]
            yield strip

    overlaps = np.zeros((host_rows.num_rows, guest_rows.num_rows))
    for left, right in zip(iter_dense_strips(host_rows), iter_dense_strips(guest_rows)):
        overlaps += left @ np.sign(right).T
    return overlaps


def _label_components(one: np.ndarray, other: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node with the smallest node in its connected component, given the edges (`one[i]`, `other[i]`)."""
    root = np.arange(n_nodes)
    while (roots_differ := root[one] != root[other]).any():
        one = root[one[roots_differ]]
        other = root[other[roots_differ]]
        np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
        while (root[root] != root).any():
            root = root[root]
    return root
