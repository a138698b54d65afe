"""Pack documents into training sequences with best-fit vector bin packing (Panigrahy et al., 2011).

Each piece of a document consumes three resources in a sequence: tokens, one document slot, and
attention, which costs the square of its length when there is no cross-document attention. Pieces
are placed longest first, each into the best-fitting sequence with enough of all three remaining.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.batches import Blocks, release_memory, releasing
from sessionflow.llm.corpus import MIB
from sessionflow.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_binary,
)
from sessionflow.llm.tokenizing import parse_tokenizer, broadcast_tokenizer

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


@dataclass(frozen=True)
class Capacity:
    """Per-sequence limits and the heuristic for choosing among the sequences a piece fits in.

    `attention` caps the sum of squared piece lengths and defaults to `tokens ** 2`. The "norm"
    heuristic picks the sequence with the smallest residual capacity after placement, and "dot"
    picks the one whose load has the largest dot product with the piece's demand. Both measure
    tokens, documents and attention as fractions of capacity, weighted by `weights`.
    """

    tokens: int = 1024
    documents: int = 128
    attention: int | None = None
    choice: Literal["norm", "dot"] = "norm"
    weights: tuple[float, float, float] = (1.0, 0.1, 0.1)

    def __post_init__(self) -> None:
        if self.limits.min() < 1 or self.choice not in ("norm", "dot"):
            raise ValueError(
                'capacities must be positive, and the choice "norm" or "dot"'
            )

    @property
    def limits(self) -> np.ndarray:
        attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, self.documents, attention])

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, int(np.sqrt(self.limits[2])))


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    capacity: Capacity = Capacity(),
    block_bytes: int = 24 * MIB,
) -> DataFrame:
    """Tokenize documents and pack them into training sequences.

    Returns one row per piece with `doc_id`, `piece`, `start`, `length`, `ids`, `sequence_id` and
    `offset`. `ids` holds the token ids as little-endian 32-bit integers.

    Each document is terminated with `eos_token_id`. It is split only if it cannot fit in one
    sequence, into maximum-length pieces of which the first may be shorter. The corpus is
    hash-partitioned into blocks of `block_bytes` that are packed independently. Each block has the
    same length distribution as the corpus, so little packing efficiency is lost.

    A null or empty text yields one piece containing only `eos_token_id`. Rows with null or
    duplicate ids are packed normally. Ties are broken by id and text, so the result does not
    depend on input order. Empty input returns an empty DataFrame.
    """
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_file)

    @releasing
    def pack_block(block: pa.Table) -> pa.Table:
        lengths, token_ids = _append_end_token(
            *parse_tokenizer(tokenizer_broadcast.value).encode(block["text"]),
            eos_token_id,
        )
        doc_idx, piece_idx, start, length = split_into_pieces(
            lengths, capacity.longest_piece
        )
        ranks = np.argsort(
            pc.sort_indices(block, [("doc_id", "ascending"), ("text", "ascending")])
        )
        sort_idx = np.argsort(ranks[doc_idx], kind="stable")
        sequence_ids, offsets = np.empty((2, len(sort_idx)), np.int64)
        sequence_ids[sort_idx], offsets[sort_idx] = pack_best_fit(
            length[sort_idx], capacity
        )
        return pa.table(
            {
                "doc_id": block["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": start,
                "length": length,
                "ids": to_binary(
                    lengths_to_offsets(length) * token_ids.itemsize, token_ids
                ),
                "sequence_id": sequence_ids + (block["block"][0].as_py() << 32),
                "offset": offsets,
            }
        )

    blocks = Blocks.of(documents, block_bytes, min_bytes=block_bytes)
    return blocks.rows.groupBy("block").applyInArrow(pack_block, _PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and its pieces' ordered `doc_ids` and `lengths`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def split_into_pieces(lengths: np.ndarray, max_length: int) -> tuple[np.ndarray, ...]:
    """Return the document index, piece index, start offset and length of each piece."""
    piece_counts = -(-lengths // max_length)
    doc_idx = parent_indices(piece_counts)
    piece_idx = concat_ranges(0, piece_counts)
    end = lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * max_length
    start = np.maximum(end - max_length, 0)
    return doc_idx, piece_idx, start, end - start


def pack_best_fit(
    lengths: np.ndarray, capacity: Capacity
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each piece a zero-based sequence id and an offset, using best-fit decreasing."""
    limits = capacity.limits[:, None]
    scale = np.array(capacity.weights) / capacity.limits.astype(float) ** 2
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2])
    remaining = np.repeat(limits, len(lengths), axis=1)
    sequence_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    n_sequences = 0
    for piece_idx in np.argsort(-lengths, kind="stable"):
        demand = demands[:, piece_idx, None]
        candidates = np.flatnonzero(remaining[0, :n_sequences] >= lengths[piece_idx])
        residual = remaining[:, candidates] - demand
        fits = (residual >= 0).all(axis=0)
        if fits.any():
            cost = scale @ (
                residual**2 if capacity.choice == "norm" else residual * demand
            )
            sequence_id = candidates[np.where(fits, cost, np.inf).argmin()]
        else:
            sequence_id = n_sequences
            n_sequences = n_sequences + 1
        sequence_ids[piece_idx], offsets[piece_idx] = (
            sequence_id,
            capacity.tokens - remaining[0, sequence_id],
        )
        remaining[:, sequence_id] -= demand[:, 0]
    return sequence_ids, offsets


def _append_end_token(
    offsets: np.ndarray, token_ids: np.ndarray, eos_token_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append `eos_token_id` to each document and return the new lengths and 32-bit token ids."""
    release_memory()
    lengths = np.diff(offsets) + 1
    ids_with_eos = np.full(lengths.sum(), eos_token_id, "<u4")
    text_mask = np.ones(lengths.sum(), bool)
    text_mask[np.cumsum(lengths) - 1] = False
    ids_with_eos[text_mask] = token_ids
    return lengths, ids_with_eos
