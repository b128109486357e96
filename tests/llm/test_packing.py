"""Tests that splitting and packing preserve all tokens, respect capacity limits and use few sequences."""

import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.compare import collect_rows
from tillhouse.llm.bpe import ID_TYPE, resolve_tokenizer_path
from tillhouse.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_best_fit,
    split_into_pieces,
    pack_pieces,
)
from tillhouse.llm.queries import BYTE_VOCABULARY, best_fit_packing


def test_sample_corpus_is_packed_losslessly_and_efficiently(
    spark, small_corpus, small_texts
):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_VOCABULARY)))
    expected = []
    for doc_id, text in sorted(small_texts.items()):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], ID_TYPE
        )
        boundaries = sorted({0, *range(len(token_ids), 0, -2048)})
        for piece, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    stop - start,
                    zlib.crc32(token_ids[start:stop].tobytes()),
                )
            )
    actual = sorted(collect_rows(best_fit_packing(spark, small_corpus)))
    assert [row[:5] for row in actual] == expected

    sequence_lengths = defaultdict(int)
    for *_, length, _, sequence_id, offset in sorted(actual, key=lambda row: row[-1]):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= 2048
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths.values()) / 2048) + 1


def test_sequences_contain_pieces_from_all_shards(documents):
    pieces_df = split_into_pieces(
        documents(["a b c d e f", "a b c", "a", None]),
        resolve_tokenizer_path(BYTE_VOCABULARY),
        tokens=4,
    )
    packed_df = pack_pieces(pieces_df, PackingConfig(tokens=4), shard_pieces=2)
    assert sorted(
        collect_rows(packed_df.select("doc_id", "piece", "start", "length"))
    ) == [
        (0, 0, 0, 3),
        (0, 1, 3, 4),
        (1, 0, 0, 4),
        (2, 0, 0, 2),
        (3, 0, 0, 1),
    ]
    sequences = dict(
        collect_rows(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    assert sum(map(len, sequences.values())) == 14 * ID_TYPE.itemsize
    for sequence_id, offset, token_ids in collect_rows(
        packed_df.select("sequence_id", "offset", "ids")
    ):
        assert sequences[sequence_id][offset * ID_TYPE.itemsize :].startswith(token_ids)


def test_respects_all_capacity_limits():
    lengths = np.sort(np.random.default_rng(1).integers(1, 60, 2000))[::-1]
    sequence_ids, _ = pack_best_fit(
        lengths, PackingConfig(tokens=100, documents=4, attention=3600)
    )
    for power, limit in enumerate((4, 100, 3600)):
        assert 0.95 * limit <= np.bincount(sequence_ids, lengths**power).max() <= limit


@pytest.mark.parametrize("weights, chosen", [((1, 0, 0), 1), ((0, 0, 1), 0)])
def test_weights_select_between_sequences_with_spare_capacity(weights, chosen):
    sequence_ids, _ = pack_best_fit(
        np.array([80, 45, 40, 10]), PackingConfig(tokens=100, weights=weights)
    )
    assert sequence_ids.tolist() == [0, 1, 1, chosen]


def test_isolates_piece_over_attention_limit_and_rejects_piece_over_token_limit():
    assert pack_best_fit(np.array([9, 1]), PackingConfig(tokens=10, attention=50))[
        0
    ].tolist() == [0, 1]
    with pytest.raises(ValueError, match="cannot fit"):
        pack_best_fit(np.array([11]), PackingConfig(tokens=10))
