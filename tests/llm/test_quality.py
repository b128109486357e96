"""Tests for quality metrics against a pure-Python reference, and for each rule against a text that violates it."""

import random

import pytest

from tests.compare import collect_rows
from tests.llm import plain
from tillhouse.llm.quality import COUNT_METRICS, QualityRule, rate_quality
from tillhouse.llm.queries import quality_rules
from tillhouse.llm.tables import read_labels


def test_sample_corpus_matches_reference_counts_and_labels(
    spark, small_corpus, small_texts
):
    actual = sorted(collect_rows(quality_rules(spark, small_corpus)))
    assert [row[1:6] for row in actual] == [
        plain.text_counts(text) for _, text in sorted(small_texts.items())
    ]
    labels = dict(
        collect_rows(read_labels(spark, small_corpus).select("doc_id", "quality"))
    )
    assert all(
        row[7] == labels[row[0]] for row in actual if row[0] in labels and row[1] >= 50
    )


def test_counts_match_reference_on_edge_case_texts(documents):
    rng = random.Random(3)
    parts = ["a", "b", "😀", "#", "<|", "\xa0", " ", " ", "\n", "\r\n", "\x0b"]
    texts = ["".join(rng.choices(parts, k=size)) for size in range(120)] + [None]
    result_df = (
        rate_quality(documents(texts)).orderBy("doc_id").select(*COUNT_METRICS[:5])
    )
    assert collect_rows(result_df) == list(map(plain.text_counts, texts))


def test_each_rule_flags_violating_text(documents, prose):
    def generate_lines(prefix: str = "", suffix: str = "") -> str:
        return "\n".join(prefix + " ".join(prose(20)) + suffix for _ in range(5))

    cases = [
        (generate_lines(), []),
        (
            " ".join(word if len(word) < 4 else word * 4 for word in prose(80)),
            ["mean_word_length"],
        ),
        (generate_lines(suffix=" <#>"), ["symbols_per_word"]),
        (" ".join(word for word in prose(99) if len(word) > 3), ["stop_word_share"]),
        (generate_lines().upper(), ["capital_share"]),
        (generate_lines() + "\nRead more" * 9, ["dup_line_share"]),
        (generate_lines(prefix="• "), ["bullet_line_share"]),
        (generate_lines(suffix="... "), ["ellipsis_line_share"]),
    ]
    result_df = (
        rate_quality(documents([text for text, _ in cases]))
        .orderBy("doc_id")
        .select("failed_rules", "kept")
    )
    assert collect_rows(result_df) == [
        (failed_rules, not failed_rules) for _, failed_rules in cases
    ]


def test_base_check_boundaries_and_custom_rules(documents):
    def make_text(n_repeated: int, n_unique: int) -> str:
        repeated_passage = " ".join(f"r{n}" for n in range(n_repeated // 2))
        return " ".join(
            [repeated_passage, *(f"s{n}" for n in range(n_unique)), repeated_passage]
        )

    texts = [
        make_text(0, 49),
        make_text(0, 50),
        make_text(30, 30),
        make_text(30, 29),
        make_text(0, 71),
    ]
    result_df = rate_quality(documents(texts), [QualityRule("n_words", highest=70)])
    result_df = result_df.orderBy("doc_id").select("base_failed", "kept")
    assert collect_rows(result_df) == [
        (True, False),
        (False, True),
        (False, True),
        (True, False),
        (False, False),
    ]
    with pytest.raises(ValueError, match="no such measure"):
        rate_quality(documents([]), [QualityRule("beauty")])
