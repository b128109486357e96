"""Pack tokenized documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents and attention cost (the sum of squared piece lengths). Pieces are
processed longest first. Among the sequences where a piece fits all three limits, it is assigned to the one left with
the smallest weighted norm of remaining capacity.

Pieces are hash-partitioned into shards that are packed independently. Each shard has the same length distribution as
the corpus, so the overhead is about one partially filled sequence per shard.
"""

import math
import os
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    concat,
    greatest,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from tillhouse.llm.batches import Columns, map_groups
from tillhouse.llm.bpe import ID_TYPE, encode_texts
from tillhouse.llm.expressions import index_range, evaluate_once
from tillhouse.llm.tables import deduplicate_by_id, select_texts
from tillhouse.sources.storage import materialize


@dataclass(frozen=True)
class PackingConfig:
    """Per-sequence capacity limits, and the weight of each remaining capacity in the best-fit score.

    The attention limit defaults to the cost of one full-length piece. With a lower limit, a piece that exceeds it
    alone gets its own sequence. The default weights prioritize filling tokens and use the others to break near ties.
    """

    tokens: int = 2048
    documents: int = 512
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-5, 1e-5)

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents, self.attention or self.tokens**2])


def split_into_pieces(
    documents: DataFrame,
    tokenizer_path: str | os.PathLike,
    tokens: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append `eos_token_id`, and split the result into pieces no longer than `tokens`.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and `ids`. Only a
    document's first piece can be shorter than `tokens`. Null or empty text yields one piece with just `eos_token_id`.
    Rows are deduplicated by id and null ids are dropped. Other columns are ignored, and empty input yields no rows.
    """
    encoded = encode_texts(
        select_texts(deduplicate_by_id(documents.select("doc_id", "text"))),
        tokenizer_path,
    )
    bytes_per_token = ID_TYPE.itemsize

    def split_ids(ids):
        num_tokens = (F.length(ids) / bytes_per_token).cast("bigint")
        shortfall = pmod(-num_tokens, lit(tokens))

        def build_piece(index):
            start = greatest(index * tokens - shortfall, lit(0))
            length = (index + 1) * tokens - shortfall - start
            piece_token_ids = substring(
                ids,
                (start * bytes_per_token + 1).cast("int"),
                (length * bytes_per_token).cast("int"),
            )
            return struct(
                index.alias("piece"),
                start.alias("start"),
                length.alias("length"),
                piece_token_ids.alias("ids"),
            )

        return transform(
            index_range(ceil(num_tokens / tokens).cast("int")), build_piece
        )

    ids_with_eos = concat("ids", lit(np.array(eos_token_id, ID_TYPE).tobytes()))
    return encoded.select("doc_id", inline(evaluate_once(ids_with_eos, split_ids)))


def pack_pieces(
    pieces: DataFrame,
    capacities: PackingConfig = PackingConfig(),
    shard_pieces: int = 8192,
) -> DataFrame:
    """Add `sequence_id` and `offset` to the output of `split_into_pieces`. Pieces are contiguous from offset 0.

    Ties are broken by the smaller id for pieces and by creation order for sequences, so the result does not depend
    on input order or partitioning. Only piece keys and lengths are shuffled to the shards.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    num_shards = max(1, math.ceil(pieces.count() / shard_pieces))
    shard = pmod(xxhash64("doc_id", "piece"), lit(num_shards)).alias("shard")
    assignments = map_groups(
        pieces.select(shard, "doc_id", "piece", "length"),
        ["shard"],
        partial(_pack_shard, capacities=capacities, shards=num_shards),
        "doc_id bigint, piece int, sequence_id bigint, offset bigint",
    )
    return pieces.join(assignments.hint("merge"), ["doc_id", "piece"])


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids` and the `doc_ids` and `offsets` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def pack_best_fit(
    lengths: np.ndarray, capacities: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order using best fit, and return each piece's sequence id and offset."""
    if lengths.max(initial=0) > capacities.tokens:
        raise ValueError(
            f"a piece of {lengths.max()} tokens cannot fit a sequence of {capacities.tokens}"
        )
    limits = capacities.vector()
    scaled_weights = np.array(capacities.weights) / limits.astype(float) ** 2
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1).astype(
        float
    )
    remaining_capacity = np.repeat(limits[:, None], len(lengths), axis=1).astype(float)
    sequence_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    num_sequences = 0
    for i, demand in enumerate(demands):
        candidates = np.flatnonzero(remaining_capacity[0, :num_sequences] >= demand[0])
        residuals = remaining_capacity.take(candidates, axis=1) - demand[:, None]
        fits = (residuals[1] >= 0) & (residuals[2] >= 0)
        if fits.any():
            sequence_id = candidates[
                np.where(fits, scaled_weights @ residuals**2, np.inf).argmin()
            ]
        else:
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        sequence_ids[i], offsets[i] = (
            sequence_id,
            capacities.tokens - remaining_capacity[0, sequence_id],
        )
        remaining_capacity[:, sequence_id] -= demand
    return sequence_ids, offsets


def _pack_shard(shard: pa.Table, capacities: PackingConfig, shards: int) -> Columns:
    pieces = shard.sort_by(
        [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
    )
    sequence_ids, offsets = pack_best_fit(pieces["length"].to_numpy(), capacities)
    return {
        "doc_id": pieces["doc_id"].to_numpy(),
        "piece": pieces["piece"].to_numpy(),
        "sequence_id": sequence_ids * shards + pieces["shard"].to_numpy(),
        "offset": offsets,
    }
