"""Test seed-and-extend substring deduplication against a reference that indexes every window."""

import hashlib
import random

import pytest

from tests.compare import collect_rows
from tests.llm import plain
from tillhouse.llm.queries import substring_dedup
from tillhouse.llm.substrings import remove_repeats


def test_substring_dedup_matches_reference_on_sample_corpus(
    spark, small_corpus, small_texts
):
    deduplicated = plain.remove_repeated_words(small_texts)
    word_counts = {
        doc_id: len(plain.words(text)) for doc_id, text in small_texts.items()
    }
    expected = [
        (
            doc_id,
            word_counts[doc_id],
            word_counts[doc_id] - len(words),
            hashlib.sha256(" ".join(words).encode()).hexdigest(),
        )
        for doc_id, words in deduplicated.items()
    ]
    assert sorted(collect_rows(substring_dedup(spark, small_corpus))) == expected


@pytest.mark.parametrize(
    "min_words, anchor_words, task_seeds", [(20, 8, 100_000), (14, 3, 200), (9, 9, 500)]
)
def test_matches_reference_when_every_anchor_is_a_hot_key(
    documents, min_words, anchor_words, task_seeds
):
    rng = random.Random(min_words)
    texts = {
        rng.randrange(-(2**62), 2**62): " ".join(
            rng.choices("ab", k=rng.randrange(150))
        )
        for _ in range(120)
    }
    result_df = remove_repeats(
        documents(texts), min_words, anchor_words, task_seeds
    ).select("doc_id", "text")
    assert {
        doc_id: plain.words(text) for doc_id, text in collect_rows(result_df)
    } == plain.remove_repeated_words(texts, min_words)


def test_window_can_match_any_earlier_anchor_occurrence(documents, prose):
    rng, passage = random.Random(2), prose(17)
    contexts = [prose(6) for _ in range(4)]
    texts = {
        doc_id: " ".join(
            prose(3) + rng.choice(contexts) + passage + rng.choice(contexts)
        )
        for doc_id in range(200)
    }
    result_df = remove_repeats(documents(texts)).select("doc_id", "text")
    assert {
        doc_id: plain.words(text) for doc_id, text in collect_rows(result_df)
    } == plain.remove_repeated_words(texts)


def test_removes_maximal_repeats_and_preserves_remaining_whitespace(documents, prose):
    passage = " ".join(prose(30))
    short_passage = " ".join(prose(19))
    texts = [
        f"{passage}\n\n{short_passage} x",
        f" Zoë\n{passage}\t ends  here\n",
        f"y {short_passage}",
        passage,
        "la " * 50,
        None,
        "",
    ]
    rows = remove_repeats(documents(texts)).orderBy("doc_id").collect()
    assert [
        (row.text, row.n_removed, list(map(tuple, row.repeats))) for row in rows
    ] == [
        (texts[0], 0, []),
        (" Zoë\nends  here\n", 30, [(1, 31)]),
        (texts[2], 0, []),
        ("", 30, [(0, 30)]),
        ("la ", 49, [(1, 50)]),
        (None, 0, []),
        ("", 0, []),
    ]
