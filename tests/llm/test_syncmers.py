"""Tests for closed syncmer selection, context independence, fingerprint similarity and alignment."""

import pytest
from pyspark.sql.functions import col, xxhash64

from tests.compare import collect_rows
from tillhouse.llm.syncmers import (
    align_pairs,
    closed_syncmers,
    compute_fingerprint,
    fingerprint_similarity,
)


def collect_anchors(documents, texts: list[str]) -> list[list[tuple]]:
    anchors_df = documents(texts).orderBy("doc_id").select(closed_syncmers(col("text")))
    return [list(map(tuple, anchors)) for [anchors] in anchors_df.collect()]


def test_anchors_have_minimum_smer_hash_at_either_end(documents, table, prose):
    words = prose(2000)
    bigrams_df = table(at=range(1999), first=words[:-1], second=words[1:]).orderBy("at")
    smer_hashes = [
        value
        for [value] in collect_rows(bigrams_df.select(xxhash64("first", "second")))
    ]
    expected = [
        i
        for i in range(1993)
        if min(smer_hashes[i : i + 7]) in (smer_hashes[i], smer_hashes[i + 6])
    ]
    [anchors] = collect_anchors(documents, [" ".join(words)])
    assert [position for position, _ in anchors] == expected
    assert len(expected) / 1993 == pytest.approx(2 / 7, abs=0.02)


def test_anchors_are_context_independent(documents, prose):
    passage = prose(60)
    standalone, embedded = collect_anchors(
        documents,
        [" ".join(passage), "\n".join(prose(33) + passage + prose(9)).upper()],
    )
    assert standalone == [
        (position - 33, anchor_hash)
        for position, anchor_hash in embedded
        if 33 <= position <= 33 + 52
    ]


def test_fingerprint_similarity_approximates_text_overlap(table, prose):
    words = prose(600)
    cjk_text = "".join(map(chr, range(0x4E00, 0x5058)))
    cases = [
        (" ".join(words), " ".join(words), 1),
        (" ".join(words), " ".join(words[:300] + prose(300)), 1 / 3),
        (" ".join(words), " ".join(prose(600)), 0),
        (cjk_text, cjk_text[:300], 1 / 2),
        ("short", "other", 0),
        (None, "", 1),
    ]
    left_texts, right_texts, expected = zip(*cases)
    df = table(at=range(len(cases)), one=left_texts, other=right_texts).orderBy("at")
    df = df.select(
        fingerprint_similarity(
            compute_fingerprint(col("one")), compute_fingerprint(col("other"))
        )
    )
    assert [similarity for [similarity] in collect_rows(df)] == pytest.approx(
        expected, abs=0.04
    )


def test_align_pairs_locates_shifted_passage(documents, table, prose):
    passage = prose(100)
    texts = [
        " ".join(words)
        for words in (prose(10) + passage, prose(55) + passage + prose(20), prose(80))
    ]
    pairs_df = table(doc_id=[0, 0, None], other_id=[1, 2, 1])
    [(*pair, shift, start, stop, _)] = collect_rows(
        align_pairs(pairs_df, documents(texts))
    )
    assert (pair, shift) == ([0, 1], 45)
    assert 10 <= start < 16 and 104 < stop <= 110
