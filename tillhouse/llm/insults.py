"""Learn an insult lexicon for a corpus's languages and jargon from labelled texts.

A toxic text is fully covered once one in fifty of its words is a known insult. Words and stems are selected greedily
by marginal coverage gain, minus a penalty proportional to their matches in clean texts. This skips the harmless words
of a heavily duplicated toxic text, even though they also occur only in toxic texts.
"""

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    explode,
    expr,
    greatest,
    inline,
    lit,
    lower,
    size,
    struct,
    transform,
    xxhash64,
)

from tillhouse.llm.arrays import counts_to_offsets, concat_ranges
from tillhouse.llm.expressions import evaluate_once, extract_matches
from tillhouse.llm.toxic_grammar import STEM_WILDCARD

SHORT_TEXT_WORDS = 50
"""Shorter texts are treated as having this many words, which caps the weight of a single word."""

_STEM_LENGTHS = range(4, 9)
_CLEAN_TEXT_PENALTY = 2.0
_MIN_GAIN = 0.3


def learn_insults(sample_df: DataFrame) -> tuple[str, ...]:
    """Return the words and stems (ending in `*`) that cover the `toxic` rows of a bounded sample of distinct texts."""

    def attach_weights(words: Column) -> Column:
        weight = SHORT_TEXT_WORDS / greatest(size(words), lit(SHORT_TEXT_WORDS))
        return transform(
            words, lambda word: struct(word.alias("word"), weight.alias("weight"))
        )

    words = inline(
        evaluate_once(extract_matches(lower("text"), r"[\p{L}\p{N}]+"), attach_weights)
    )
    occurrences_df = sample_df.withColumn("text_key", xxhash64("text")).select(
        "text_key", "toxic", words
    )
    candidates = _find_candidate_terms(occurrences_df).toArrow()
    if not candidates.num_rows:
        return ()
    spark = sample_df.sparkSession
    toxic_occurrences_df = occurrences_df.filter("toxic")
    terms_df = (
        toxic_occurrences_df.select("word")
        .distinct()
        .withColumn("term", _explode_terms())
    )
    matches = terms_df.join(
        broadcast(spark.createDataFrame(candidates.select(["term"]))), "term"
    ).toArrow()
    # Dictionary-encode the words so that each occurrence takes three numbers, however many terms match it.
    encoded_words = matches["word"].combine_chunks().dictionary_encode()
    vocab = pa.table(
        {
            "word": encoded_words.dictionary,
            "number": np.arange(len(encoded_words.dictionary), dtype=np.int32),
        }
    )
    word_weights_df = (
        toxic_occurrences_df.join(broadcast(spark.createDataFrame(vocab)), "word")
        .groupBy("text_key", "number")
        .agg(F.sum("weight").alias("weight"))
    )
    return _select_terms_greedily(
        candidates,
        matches.append_column("number", encoded_words.indices),
        word_weights_df.toArrow(),
    )


def _explode_terms() -> Column:
    stems = (
        expr(f"IF(length(word) >= {n}, left(word, {n}) || '{STEM_WILDCARD}', NULL)")
        for n in _STEM_LENGTHS
    )
    return explode(array_compact(array("word", *stems)))


def _find_candidate_terms(occurrences_df: DataFrame) -> DataFrame:
    """Return each `term` that occurs in multiple toxic texts and could reach the minimum gain.

    `use` is its total weight in toxic texts, and `cost` is its penalty for occurrences in clean texts.
    """
    word_stats_df = occurrences_df.groupBy("word").agg(
        expr("sum(IF(toxic, weight, 0)) AS use"),
        expr(f"sum(IF(toxic, 0, {_CLEAN_TEXT_PENALTY} * weight)) AS cost"),
        expr("min(IF(toxic, text_key, NULL)) AS one_text"),
        expr("max(IF(toxic, text_key, NULL)) AS other_text"),
    )
    term_stats_df = (
        word_stats_df.withColumn("term", _explode_terms())
        .groupBy("term")
        .agg(
            *map(
                expr,
                (
                    "sum(use) AS use",
                    "sum(cost) AS cost",
                    "min(one_text) < max(other_text) AS spread",
                ),
            )
        )
    )
    return term_stats_df.filter(f"spread AND use - cost >= {_MIN_GAIN}").select(
        "term", "use", "cost"
    )


def _select_terms_greedily(
    candidates: pa.Table, matches: pa.Table, word_weights: pa.Table
) -> tuple[str, ...]:
    """Select terms by marginal coverage gain using the lazy greedy algorithm.

    `matches` maps each `term` to the ids (`number`) of the words it matches, and `word_weights` holds each word's
    `weight` in each toxic text.

    A term's gain is at most `use` minus `cost` and never increases as other terms are selected. Terms are therefore
    kept in a heap ordered by their last known upper bound, and the top term is the best once its gain equals its bound.
    """
    by_term = (
        matches.sort_by("number")
        .group_by("term", use_threads=False)
        .aggregate([("number", "list")])
    )
    word_ids_by_term = by_term["number_list"].take(
        pc.index_in(candidates["term"], by_term["term"].combine_chunks())
    )
    word_weights = word_weights.sort_by("number")
    text_keys, text_idx = np.unique(
        word_weights["text_key"].to_numpy(), return_inverse=True
    )
    counts = np.bincount(word_weights["number"].to_numpy())
    starts = counts_to_offsets(counts)
    costs = candidates["cost"].to_numpy()
    upper_bounds = np.round(candidates["use"].to_numpy() - costs, 6).tolist()
    # Break ties in favour of the most specific term.
    terms = candidates["term"].to_pylist()
    heap = [
        (-upper_bounds[i], (term.endswith(STEM_WILDCARD), -len(term), term), i)
        for i, term in enumerate(terms)
    ]
    heapq.heapify(heap)

    remaining_weights = word_weights["weight"].to_numpy().copy()
    uncovered = np.ones(len(text_keys))
    selected_terms = []
    while heap:
        _, tie_breaker, term_idx = heapq.heappop(heap)
        word_ids = word_ids_by_term[term_idx].values.to_numpy()
        occurrence_idx = concat_ranges(starts[word_ids], counts[word_ids])
        matched_texts, inverse_idx = np.unique(
            text_idx[occurrence_idx], return_inverse=True
        )
        added_coverage = np.minimum(
            np.bincount(inverse_idx, remaining_weights[occurrence_idx]),
            uncovered[matched_texts],
        )
        # Exclude the term's largest single-text contribution, since any word of that text would contribute as much.
        gain = float(
            np.round(added_coverage.sum() - added_coverage.max() - costs[term_idx], 6)
        )
        if gain < _MIN_GAIN:
            continue
        if heap and heap[0] < (-gain, tie_breaker, term_idx):
            heapq.heappush(heap, (-gain, tie_breaker, term_idx))
        else:
            selected_terms.append(terms[term_idx])
            uncovered[matched_texts] -= added_coverage
            remaining_weights[occurrence_idx] = 0
    return tuple(sorted(selected_terms))
