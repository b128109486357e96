"""Document fingerprinting with closed syncmers, using only built-in Spark functions.

A k-gram of tokens is a closed syncmer if its s-gram with the smallest hash is the first or the last one. Selection
depends only on the k-gram itself, so an edit changes only the anchors it overlaps. About 2 / (k - s + 1) of all
k-grams are selected, and texts that share 2k - s - 1 consecutive tokens always share a syncmer.

Based on Edgar, "Syncmers are more sensitive than minimizers for selecting conserved k-mers" (PeerJ, 2021).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    coalesce,
    count,
    expr,
    inline,
    least,
    lit,
    lower,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.expressions import (
    index_range,
    evaluate_once,
    extract_matches,
    text_or_empty,
    with_struct_fields,
)
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.storage import materialize

# A token is a word, or a single character from an East Asian script that is written without spaces.
_TOKEN = r"[^\s\u2e80-\u9fff]+|[\u2e80-\u9fff]"


def closed_syncmers(text: Column, k: int = 8, s: int = 2) -> Column:
    """Return the 0-based token `position` and 64-bit `hash` of each closed syncmer, ignoring case and spacing.

    A text too short to contain one, including a null or empty text, gets a single anchor covering all its tokens.
    """
    if not 1 <= s < k:
        raise ValueError("the inner length s must be at least 1 and less than k")

    def select_anchors(tokens: Column) -> Column:
        def hash_ngram(start: Column, length: int) -> Column:
            return xxhash64(*(tokens[start + offset] for offset in range(length)))

        def build_anchor(position: Column, hash_value: Column) -> Column:
            return struct(position.alias("position"), hash_value.alias("hash"))

        def find_syncmer_starts(hashes: Column) -> Column:
            return F.filter(
                index_range(size(tokens) - k + 1),
                lambda i: least(hashes[i], hashes[i + (k - s)])
                == array_min(F.slice(hashes, i + 1, k - s + 1)),
            )

        def build_anchors_with_fallback(starts: Column) -> Column:
            anchors = transform(starts, lambda i: build_anchor(i, hash_ngram(i, k)))
            return when(size(starts) > 0, anchors).otherwise(
                array(build_anchor(lit(0), xxhash64(tokens)))
            )

        inner_hashes = transform(
            index_range(size(tokens) - s + 1), lambda i: hash_ngram(i, s)
        )
        return evaluate_once(
            evaluate_once(inner_hashes, find_syncmer_starts),
            build_anchors_with_fallback,
        )

    return evaluate_once(
        extract_matches(lower(coalesce(text, lit(""))), _TOKEN), select_anchors
    )


def compute_fingerprint(text: Column, k: int = 8, s: int = 2) -> Column:
    """Return the text's distinct anchor hashes as space-separated 32-bit hex values in ascending order."""
    hashes = transform(
        closed_syncmers(text, k, s),
        lambda anchor: shiftrightunsigned(anchor["hash"], 32),
    )
    return lower(
        array_join(
            transform(sort_array(array_distinct(hashes)), lambda value: F.hex(value)),
            " ",
        )
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints: 1 for identical texts, 0 for texts with no shared anchor."""

    def compute_jaccard(left_hashes: Column, right_hashes: Column) -> Column:
        return evaluate_once(
            size(array_intersect(left_hashes, right_hashes)),
            lambda n_shared: n_shared
            / (size(left_hashes) + size(right_hashes) - n_shared),
        )

    return evaluate_once(
        split(left, " "),
        lambda left_hashes: evaluate_once(
            split(right, " "),
            lambda right_hashes: compute_jaccard(left_hashes, right_hashes),
        ),
    )


def with_fingerprint(
    documents: DataFrame,
    of: str = "text",
    name: str = "fingerprint",
    k: int = 8,
    s: int = 2,
) -> DataFrame:
    """Add the fingerprint of column `of` as column `name`, overwriting any existing column with that name.

    Nulls are treated as empty text, and fingerprint size grows with text length. All rows are kept, even duplicates.
    """
    return with_struct_fields(
        documents, struct(compute_fingerprint(text_or_empty(of), k, s)), [name]
    )


def align_pairs(
    pairs: DataFrame, documents: DataFrame, k: int = 8, s: int = 2
) -> DataFrame:
    """Align each document pair (`doc_id`, `other_id`) on its shared anchors, returning one row per `shift`.

    `start` and `stop` give the token span of the matching anchors in the first document, and `n_anchors` is their
    count. In the other document they occur `shift` tokens later. Only an anchor's first occurrence in a document is
    used. Pairs with no shared anchor, or with a null or unknown id, produce no rows.
    """
    anchors = materialize(
        documents.select("doc_id", inline(closed_syncmers(text_or_empty(), k, s)))
        .groupBy("doc_id", "hash")
        .agg(F.min("position").alias("position"))
    )
    left_anchors = join_lookup(
        materialize(pairs.select("doc_id", "other_id").distinct()), anchors, "doc_id"
    )
    return (
        left_anchors.join(
            anchors.toDF("other_id", "hash", "other_position"), ["other_id", "hash"]
        )
        .groupBy("doc_id", "other_id", expr("other_position - position AS shift"))
        .agg(
            F.min("position").alias("start"),
            (F.max("position") + k).alias("stop"),
            count("*").alias("n_anchors"),
        )
    )
