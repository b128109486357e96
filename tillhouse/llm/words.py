"""Tokenize a batch of texts into flat arrays of words."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    splitmix64,
)


class TokenizedBatch:
    """A batch of texts split on ASCII whitespace and flattened into one array of words. Null texts have no words.

    `owner` holds each word's row index. `counts` and `first` hold each text's word count and starting offset.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        is_nonempty = pc.binary_length(tokens.flatten()).to_numpy() > 0
        self.values = tokens.flatten().filter(is_nonempty)
        self.owner = pc.list_parent_indices(tokens).to_numpy()[is_nonempty]
        self.counts = np.bincount(self.owner, minlength=len(texts))
        self.first = counts_to_offsets(self.counts)[:-1]

    def gram_starts(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of `length` words that fits within a single text."""
        return concat_ranges(self.first, np.maximum(self.counts - length + 1, 0))

    def gram_hashes(self, length: int) -> np.ndarray:
        """Return a 64-bit hash of the `length`-word n-gram starting at each word, truncated at the end of its text."""
        encoded = self.values.cast(pa.binary()).dictionary_encode()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
        )
        padded_indices = np.arange(len(self.owner)) + self.owner * (length - 1)
        size = len(self.owner) + len(self.counts) * (length - 1)
        padded = np.zeros(size + length, np.int64)
        sums = np.zeros(size, np.int64)
        padded[padded_indices] = hashes.view(np.int64)[encoded.indices.to_numpy()]
        for offset, multiplier in enumerate(splitmix64(np.arange(length)) | 1):
            sums += padded[offset : offset + size] * multiplier
        return splitmix64(sums[padded_indices])

    def joined(self, starts: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Return one space-separated string for each word range given by `starts` and `counts`."""
        passages = to_list_array(
            self.values.take(concat_ranges(starts, counts)), counts
        )
        return pc.binary_join(passages, pa.scalar(" ", self.values.type))
