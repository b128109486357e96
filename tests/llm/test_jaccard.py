"""Tests for the Jaccard similarity join against an all-pairs reference implementation."""

import random
from fractions import Fraction

import pytest

from tests.compare import collect_rows
from tests.llm import plain
from tillhouse.llm import jaccard
from tillhouse.llm.jaccard import find_near_duplicate_groups
from tillhouse.llm.queries import ngram_jaccard_join
from tillhouse.operators.joins import BROADCAST_BYTES


@pytest.fixture
def tangled(prose) -> dict[int, str | None]:
    """Build a corpus of edited copies around the threshold, a transitive chain, exact duplicates and boilerplate."""
    rng, footer = random.Random(1), prose(12)

    def apply_random_edits(words: list[str], n_edits: int) -> list[str]:
        positions = rng.sample(range(len(words)), n_edits)
        return [
            f"edit{rng.randrange(3)}" if i in positions else word
            for i, word in enumerate(words)
        ]

    originals = [prose(size) for size in (40, 90, 90, 1500)]
    chain = prose(400)
    texts = [
        apply_random_edits(words, rng.randrange(len(words) // 35 + 1)) + footer
        for words in originals
        for _ in range(25)
    ]
    texts += [chain[start : start + 60] for start in range(0, 340, 5)]
    texts += [originals[1] + footer] * 100 + [
        prose(size) + footer for size in range(30)
    ]
    # Three templates, whose instances are linked directly, only via the bare template, and not at all, respectively.
    for template, n_extra_words, include_template in [
        (prose(100), 5, False),
        (prose(100), 20, True),
        (prose(100), 20, False),
    ]:
        texts += [template + prose(n_extra_words) for _ in range(6)] * 2 + [
            template
        ] * include_template
    ids = rng.sample(range(-(2**61), 2**61), len(texts) + 6)
    return dict(
        zip(
            ids,
            [*map(" ".join, texts), None, "", " \n", "Two words", "two\tWORDS ", "two"],
        )
    )


def test_sample_corpus_matches_reference(spark, small_corpus, small_texts):
    result_df = ngram_jaccard_join(spark, small_corpus)
    assert result_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_shingles", "component_id", "n_links")
    ]
    assert sorted(collect_rows(result_df)) == plain.jaccard_groups(small_texts)


def test_splitting_skewed_columns_and_blocks_into_small_tasks_preserves_result(
    documents, tangled, configure
):
    configure({BROADCAST_BYTES: "0"})
    result_df = find_near_duplicate_groups(documents(tangled), task_entries=3000)
    assert sorted(collect_rows(result_df)) == plain.jaccard_groups(tangled)


def test_large_near_duplicate_cluster_is_counted_exactly_without_self_join(
    documents, prose, monkeypatch
):
    rng = random.Random(2)
    original = prose(200)
    tile_row_counts = []

    def make_edited_copy(n_edits: int) -> str:
        positions = rng.sample(range(len(original)), n_edits)
        return " ".join(
            "edit" if i in positions else word for i, word in enumerate(original)
        )

    def spy_map_groups(tiles_df, *args, map_groups=jaccard.map_groups):
        tile_row_counts.append(tiles_df.count())
        return map_groups(tiles_df, *args)

    monkeypatch.setattr(jaccard, "map_groups", spy_map_groups)
    cluster = [make_edited_copy(2) for _ in range(400)]
    texts = dict(
        enumerate(
            cluster
            + cluster[:20]
            + [make_edited_copy(n_edits) for n_edits in (3, 3, 4, 4, 5, 9)]
        )
    )
    result_df = find_near_duplicate_groups(documents(texts), task_entries=10_000)
    assert sorted(collect_rows(result_df)) == plain.jaccard_groups(texts)
    # A self-join of the cluster would replicate each of its rows to about 40 tiles.
    assert sum(tile_row_counts) < 3 * len(texts)


def test_custom_shingle_size_and_threshold(documents, tangled):
    result_df = find_near_duplicate_groups(
        documents(tangled), shingle_words=2, threshold=0.93
    )
    assert sorted(collect_rows(result_df)) == plain.jaccard_groups(
        tangled, 2, Fraction(93, 100)
    )


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(documents):
    texts = [
        "a b c d e f g h i",
        "A B C D E F G H",
        "k l m n o p q r",
        "k l m n o p q",
        "É",
        "é",
    ]
    expected = [
        (0, 5, 0, 1),
        (1, 4, 0, 1),
        (2, 4, 2, 0),
        (3, 3, 3, 0),
        (4, 1, 4, 0),
        (5, 1, 5, 0),
    ]
    assert (
        sorted(collect_rows(find_near_duplicate_groups(documents(texts)))) == expected
    )
