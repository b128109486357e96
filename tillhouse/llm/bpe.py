"""Byte-pair encoding (BPE) and decoding, with splitting at forced token boundaries.

Two bytes that are never adjacent in any vocabulary token cannot be merged, so there is always a token boundary between
them. Words are split at these boundaries, the fragments are merged independently, and their ids are concatenated.
This lets NumPy vectorize merges across all fragments in a batch, and keeps very long words cheap to encode.

The vocabulary is a `tokenizers` JSON file, whose normalizer and pre-tokenizer are applied as configured. Token ids
are stored as packed little-endian uint32 values, the format that training jobs read.
"""

import json
import os
import re
import sys
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_string_buffers,
    is_ascii_space,
    counts_to_offsets,
    run_starts,
)
from tillhouse.llm.batches import Columns, with_computed_columns
from tillhouse.llm.expressions import text_or_empty

ID_TYPE = np.dtype("<u4")

_NO_MERGE = np.iinfo(np.int32).max
_MAX_CACHE_BYTES = 8 * 1024**2
_PLAIN_WORD = re.compile(" [a-zß-öø-ÿ]+")


def resolve_tokenizer_path(name: str, folder: str | os.PathLike | None = None) -> Path:
    """Return the path of tokenizer file `name` in `folder`, which defaults to $TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def encode_texts(df: DataFrame, tokenizer_path: str | os.PathLike) -> DataFrame:
    """Add `ids`, the token ids of `text`. Special tokens are recognised in the text but never inserted.

    Null or empty text produces no ids. The tokenizer file only needs to exist on the driver.
    """
    definition = _read_tokenizer_definition(tokenizer_path)
    input_cols = [text_or_empty().alias("text")]
    return with_computed_columns(
        df,
        input_cols,
        lambda batch: {"ids": _get_codec(definition).encode(batch[0])},
        "ids binary",
    )


def decode_ids(df: DataFrame, tokenizer_path: str | os.PathLike) -> DataFrame:
    """Decode `ids` into a `decoded` column, keeping special tokens. Null gives empty text; unknown ids are skipped."""
    definition = _read_tokenizer_definition(tokenizer_path)
    return with_computed_columns(
        df,
        ["ids"],
        lambda batch: {"decoded": _get_codec(definition).decode(batch[0])},
        "decoded string",
    )


def encode_and_decode(df: DataFrame, tokenizer_path: str | os.PathLike) -> DataFrame:
    """Combine `encode_texts` and `decode_ids` in a single Python worker, to show what a round trip loses."""
    definition = _read_tokenizer_definition(tokenizer_path)

    def round_trip(batch: pa.RecordBatch) -> Columns:
        ids = _get_codec(definition).encode(batch[0])
        return {"ids": ids, "decoded": _get_codec(definition).decode(ids)}

    return with_computed_columns(
        df, [text_or_empty().alias("text")], round_trip, "ids binary, decoded string"
    )


class MergeRules:
    """BPE merge rules, with a lookup table of the byte pairs that are adjacent in at least one token."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        alphabet = _bytes_to_unicode()
        self._byte_of = np.arange(max(map(ord, alphabet)) + 1)
        self._byte_of[list(map(ord, alphabet))] = range(256)
        self._inner_id = np.array([vocab[char] for char in alphabet])
        self._final_id = np.array([vocab[char + suffix] for char in alphabet])

        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        pairs = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in rules], np.int64
        )
        self._pairs = pd.Index(pairs)
        self._merged_id = np.array(
            [vocab[left + right] for left, right in rules], np.int64
        )
        rank_by_id = np.full(max(vocab.values()) + 1, -1)
        rank_by_id[self._merged_id] = np.arange(len(rules))
        if (
            np.maximum(rank_by_id[pairs >> 32], rank_by_id[pairs & 0xFFFFFFFF])
            >= np.arange(len(rules))
        ).any():
            raise ValueError("a merge rule uses a token that a later rule makes")

        data, is_end = self._bytes(
            [token.removesuffix(suffix) or token for token in vocab]
        )
        self.joinable = np.zeros((256, 256), bool)
        self.joinable[data[:-1][~is_end[:-1]], data[1:][~is_end[:-1]]] = True

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-word offsets for `words`, given in the byte-level alphabet or as Latin-1."""
        data, is_end = self._bytes(words)
        split_after = is_end | ~self.joinable[data, np.roll(data, -1)]
        ids = np.where(is_end, self._final_id[data], self._inner_id[data])
        keep_mask = self._merge(ids, fragment=np.cumsum(split_after) - split_after)
        return ids[keep_mask].astype(ID_TYPE), np.concatenate(
            [[0], np.cumsum(keep_mask)[is_end]]
        )

    def _merge(self, ids: np.ndarray, fragment: np.ndarray) -> np.ndarray:
        """Merge `ids` in place, applying each fragment's lowest-rank rule per pass. Return a mask of ids to keep."""
        keep_mask = np.ones(len(ids), bool)
        active = np.arange(len(ids))
        ranks = np.empty(len(ids), np.int64)
        stale = np.ones(len(ids), bool)
        while len(active):
            starts = run_starts(fragment[active])
            counts = np.diff(starts, append=len(active))
            indices = np.flatnonzero(stale[:-1])
            rule_indices = self._pairs.get_indexer(
                ids[active[indices]] << 32 | ids[active[indices + 1]]
            )
            ranks[indices] = np.where(rule_indices < 0, _NO_MERGE, rule_indices)
            ranks[starts + counts - 1] = _NO_MERGE
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), counts)
            still_active = min_ranks != _NO_MERGE
            indices = _drop_overlapping_pairs(
                np.flatnonzero(still_active & (ranks == min_ranks))
            )
            ids[active[indices]] = self._merged_id[ranks[indices]]
            keep_mask[active[indices + 1]] = still_active[indices + 1] = False
            stale = np.zeros(len(active), bool)
            stale[indices] = stale[indices - 1] = True
            active = active[still_active]
            ranks = ranks[still_active]
            stale = stale[still_active]
        return keep_mask

    def _bytes(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        data = self._byte_of.take(
            np.frombuffer("".join(words).encode("utf-32-le"), "<u4"), mode="clip"
        )
        is_end = np.zeros(len(data), bool)
        is_end[counts_to_offsets(np.fromiter(map(len, words), np.int64))[1:] - 1] = True
        return data, is_end


class BpeCodec:
    """Batch encoder and decoder that matches the output of the `tokenizers` library for the same definition."""

    def __init__(self, definition: bytes):
        self._definition = definition
        config = json.loads(definition)
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._decodes_bytes = config["decoder"] is not None
        empty_model_config = {
            **config,
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(empty_model_config))
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        # Fast path: most segments are a space plus a lowercase word. Skip the pre-tokenizer if it leaves those intact.
        probe = " " + "".join(
            chr(code) for code in range(256) if _PLAIN_WORD.fullmatch(f" {chr(code)}")
        )
        mapped_probe = "".join(map(_bytes_to_unicode().__getitem__, probe.encode()))
        self._plain_start = {(mapped_probe,): 0, (mapped_probe[1:],): 1}.get(
            tuple(self._words_by_library(probe))
        )
        self._known_runs = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = get_string_buffers(texts)
        boundaries = _find_run_boundaries(data, offsets)
        segments = to_binary_array(data, boundaries).dictionary_encode()
        ids, segment_offsets = get_string_buffers(
            self._recalled(segments.dictionary).take(segments.indices)
        )
        return to_binary_array(
            ids, segment_offsets[np.searchsorted(boundaries, offsets)]
        )

    def decode(self, encoded: pa.Array) -> pa.Array | list[str]:
        data, offsets = get_string_buffers(encoded)
        tokens = self._tokens.take(
            np.minimum(data.view(ID_TYPE), len(self._tokens) - 1)
        )
        counts = np.diff(
            counts_to_offsets(tokens.is_valid().to_numpy(False))[
                offsets // ID_TYPE.itemsize
            ]
        )
        joined = pc.binary_join(
            to_list_array(tokens.drop_null(), counts),
            b"" if self._decodes_bytes else b" ",
        )
        return (
            [text.decode(errors="replace") for text in joined.to_pylist()]
            if self._decodes_bytes
            else joined
        )

    @cached_property
    def merges(self) -> MergeRules:
        return MergeRules(json.loads(self._definition)["model"])

    @cached_property
    def _tokens(self) -> pa.Array:
        """Lookup table from token id to decoded bytes, with a trailing null for out-of-range ids."""
        char_to_byte = {char: byte for byte, char in enumerate(_bytes_to_unicode())}
        id_to_bytes = {}
        for token, token_id in {
            **json.loads(self._definition)["model"]["vocab"],
            **self._special_ids,
        }.items():
            is_byte_level = self._decodes_bytes and char_to_byte.keys() >= set(token)
            id_to_bytes[token_id] = (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )
        return pa.array(map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary())

    def _recalled(self, segments: pa.Array) -> pa.Array:
        """Encode distinct segments. Each worker caches the first ones it sees, which tend to include frequent ones."""
        cache_hits = pc.index_in(self._known_runs, segments)
        indices = np.full(len(segments), -1)
        indices[cache_hits.drop_null().to_numpy()] = np.flatnonzero(
            cache_hits.is_valid()
        )
        uncached = segments.filter(indices < 0)
        indices[indices < 0] = len(self._known_ids) + np.arange(len(uncached))
        encoded = self._encoded(
            [segment.decode(errors="replace") for segment in uncached.to_numpy(False)]
        )
        ids = pa.concat_arrays([self._known_ids, pa.array(encoded, pa.large_binary())])
        if self._known_runs.nbytes + uncached.nbytes <= _MAX_CACHE_BYTES:
            self._known_runs, self._known_ids = (
                pa.concat_arrays([self._known_runs, uncached]),
                ids,
            )
        return ids.take(indices)

    def _encoded(self, segments: list[str]) -> list[bytes]:
        if not any(map(self._special.search, segments)):
            return self._encoded_plainly(segments)
        split_segments = [self._special.split(segment) for segment in segments]
        ordinary_ids = iter(
            self._encoded_plainly(
                [part for parts in split_segments for part in parts[::2]]
            )
        )
        special_ids = {
            token: np.array(token_id, ID_TYPE).tobytes()
            for token, token_id in self._special_ids.items()
        }
        return [
            b"".join(special_ids.get(part) or next(ordinary_ids) for part in parts)
            for parts in split_segments
        ]

    def _encoded_plainly(self, segments: list[str]) -> list[bytes]:
        words, word_offsets = [], [0]
        for segment in segments:
            if self._plain_start is not None and _PLAIN_WORD.fullmatch(segment):
                words.append(segment[self._plain_start :].encode().decode("latin-1"))
            else:
                words += self._words_by_library(segment)
            word_offsets.append(len(words))
        ids, offsets = self.merges.encode(words)
        return to_binary_array(ids, offsets[word_offsets]).to_numpy(False).tolist()

    def _words_by_library(self, segment: str) -> list[str]:
        return [word for word, _ in self._split(self._normalize(segment))]


@cache
def _get_codec(definition: bytes) -> BpeCodec:
    return BpeCodec(definition)


def _read_tokenizer_definition(tokenizer_path: str | os.PathLike) -> bytes:
    """Read the tokenizer file and validate that it only uses features supported by `BpeCodec`."""
    definition = Path(tokenizer_path).read_bytes()
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or last_step.get("type") != "ByteLevel"
        or last_step["add_prefix_space"]
        or (config["decoder"] or last_step)["type"] != "ByteLevel"
        or any(
            token.get(flag)
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
        or any(
            re.search(r"[\s.,]", token["content"]) for token in config["added_tokens"]
        )
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE vocabulary")
    return definition


def _find_run_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that segment the texts without splitting words, so each distinct segment is encoded once.

    Splits at text boundaries, ASCII whitespace after non-whitespace, and a period or comma after a letter a-z.
    """
    is_space = is_ascii_space(data)
    indices = np.flatnonzero(is_space[2:] & ~is_space[1:-1]) + 2
    is_boundary = np.zeros(len(data) + 1, bool)
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary[1:-1] = is_letter[:-1] & is_punctuation[1:]
    is_boundary[offsets] = is_boundary[
        indices[~_build_whitespace_suffix_table()[data[indices - 2], data[indices - 1]]]
    ] = True
    return np.flatnonzero(is_boundary)


@cache
def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 encoded whitespace character."""
    is_suffix = np.zeros((256, 256), bool)
    for char in filter(str.isspace, map(chr, range(sys.maxunicode + 1))):
        *leading_bytes, last_byte = char.encode()
        is_suffix[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return is_suffix


def _bytes_to_unicode() -> list[str]:
    """Return the byte-level alphabet: printable bytes map to themselves, the rest to code points from U+0100."""
    non_printable = [
        byte
        for byte in range(256)
        if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
    ]
    return [
        chr(0x100 + non_printable.index(byte) if byte in non_printable else byte)
        for byte in range(256)
    ]


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Resolve pairs that start at consecutive positions, as in "aaaa", by keeping every other one from the left."""
    indices = np.arange(len(positions))
    starts = run_starts(positions - indices)
    return positions[
        (indices - np.repeat(starts, np.diff(starts, append=len(positions)))) % 2 == 0
    ]
