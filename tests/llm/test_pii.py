"""Tests for PII detection: known formats checked against reference regexes, and pattern bootstrapping.

All addresses, numbers and handles here are synthetic test data.
"""

import hashlib
import random

import pytest

from tests.compare import collect_rows
from tests.llm import plain
from tillhouse.llm.expressions import text_or_empty
from tillhouse.llm.pii import (
    PII_FORMATS,
    find_personal_data,
    find_format_spans,
    learn_patterns,
    redact,
)
from tillhouse.llm.queries import personal_data
from tillhouse.operators.joins import BROADCAST_BYTES

# Emails seed the pattern "write to _". It matches three handles, which seed "forum name _", which matches a fourth.
BOOTSTRAP_CHAIN_TEXTS = [
    *(f"Please write to user{n}@mail.example today." for n in range(12)),
    *(f"Or write to heron_{n}\nif you like." for n in range(3)),
    *(f"My forum name: heron_{n}" for n in range(3)),
    "Her forum name: otter_77",
    "Ask otter_77 😀 or otter_77.",
    "The part number AX-20931 is back in stock. " * 5,
    "We have to go to town to see what is to be had. " * 99 + "It comes to 12345.",
]


def test_sample_corpus_matches_reference(spark, small_corpus, small_texts):
    expected = []
    for doc_id, text in sorted(small_texts.items()):
        spans = plain.formatted_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PII_FORMATS)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
                0,
            )
        )
    assert sorted(collect_rows(personal_data(spark, small_corpus))) == expected


def test_adjacent_overlapping_and_invalid_formats_match_reference(documents):
    rng = random.Random(8)
    parts = [
        *"a.@-+_( é😀19",
        "x@y.z",
        "1.2.3.",
        "255",
        "256",
        "000",
        "4111 1111-1111 1111",
        "+1 (555) 01",
        "9" * 12,
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(1500)]
    actual = (
        documents(texts)
        .orderBy("doc_id")
        .select(find_format_spans(text_or_empty()))
        .collect()
    )
    expected = list(map(plain.formatted_spans, texts))
    assert {kind for spans in expected for kind, *_ in spans} == set(PII_FORMATS)
    assert [list(map(tuple, spans)) for [spans] in actual] == expected


@pytest.mark.parametrize("settings", [{}, {BROADCAST_BYTES: "0"}])
def test_bootstraps_new_patterns_from_discovered_identifiers(
    documents, configure, settings
):
    configure(settings)
    redacted_texts = dict(
        collect_rows(
            redact(find_personal_data(documents(BOOTSTRAP_CHAIN_TEXTS))).select(
                "doc_id", "text"
            )
        )
    )
    assert [redacted_texts[doc_id] for doc_id in (0, 12, 15, 18, 19, 20, 21)] == [
        "Please write to [EMAIL] today.",
        "Or write to [IDENTIFIER]\nif you like.",
        "My forum name: [IDENTIFIER]",
        "Her forum name: [IDENTIFIER]",
        "Ask [IDENTIFIER] 😀 or [IDENTIFIER].",
        *BOOTSTRAP_CHAIN_TEXTS[20:],
    ]


def test_learns_patterns_from_seeds_but_not_from_duplicates(documents):
    texts = [f"Badge ZX-{n}0001" for n in range(4)] + [
        "Mail me@mail.example",
        "Mail 12345",
    ] * 50
    patterns_df = learn_patterns(
        documents(texts), seeds=["ZX-00001", "ZX-10001", "ZX-20001"]
    )
    # With three seeds and one discovered identifier, the confidence c converges to the fixed point c = (3 + c) / 5.
    assert collect_rows(patterns_df) == [("badge _", 4, pytest.approx(0.75, abs=0.01))]


def test_redaction_merges_overlapping_spans(documents):
    texts = ["é 1.2.3.4@mail.example, +1 10.0.0.1 22 33 and 9.9.9.9", "nothing", None]
    redacted_df = redact(
        documents(texts).withColumn("spans", find_format_spans(text_or_empty()))
    ).orderBy("doc_id")
    assert collect_rows(redacted_df.select("text")) == [
        ("é [EMAIL], [PHONE] and [IP]",),
        ("nothing",),
        (None,),
    ]


def test_long_runs_and_many_matches_avoid_quadratic_runtime(documents):
    texts = [
        "a" * 300_000 + "@",
        "1" * 300_000,
        "1 " * 150_000,
        "x@y" + ".z" * 100_000,
        "é 10.0.0.1 " * 20_000,
    ]
    redacted_df = redact(
        documents(texts).withColumn("spans", find_format_spans(text_or_empty()))
    )
    assert sorted(collect_rows(redacted_df.select("doc_id", "text"))) == [
        *enumerate([*texts[:3], "[EMAIL]", "é [IP] " * 20_000])
    ]
