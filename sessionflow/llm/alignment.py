"""Batched Smith-Waterman local alignment of word sequences."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from sessionflow.llm.batches import slice_by_size
from sessionflow.llm.ragged import concat_ranges

Sequences = tuple[np.ndarray, np.ndarray]

_CELLS_PER_ROW = 1 << 16


@dataclass(frozen=True)
class Scoring:
    """Per-word match score, mismatch penalty and gap penalty."""

    match: int = 2
    mismatch: int = 1
    gap: int = 1


def align(items: Sequences, passages: Sequences, scoring: Scoring) -> np.ndarray:
    """Return each pair's best alignment in a 3 x N array: score, passage start and passage end.

    Both inputs are (offsets, values) tuples. Ties are broken by earliest end in the item, then
    earliest end in the passage, then shortest span. Pairs are bucketed by length to limit the
    work wasted on padding.
    """
    item_lengths = np.diff(items[0])
    passage_lengths = np.diff(passages[0])
    buckets = np.frexp(item_lengths)[1] * 64 + np.frexp(passage_lengths)[1]
    result = np.zeros((3, len(buckets)), np.int64)
    for bucket in np.unique(buckets):
        bucket_pairs = np.flatnonzero(buckets == bucket)
        for batch_slice in slice_by_size(
            passage_lengths[bucket_pairs] + 1, _CELLS_PER_ROW
        ):
            pairs = bucket_pairs[batch_slice]
            result[:, pairs] = _smith_waterman(
                *_pad_sequences(items, pairs), *_pad_sequences(passages, pairs), scoring
            )
    return result


def _pad_sequences(
    sequences: Sequences, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    offsets, values = sequences
    lengths = offsets[indices + 1] - offsets[indices]
    mask = np.arange(lengths.max()) < lengths[:, None]
    padded = np.zeros(mask.shape, values.dtype)
    padded[mask] = values[concat_ranges(offsets[indices], lengths)]
    return padded, mask


def _smith_waterman(
    items: np.ndarray,
    item_mask: np.ndarray,
    passages: np.ndarray,
    passage_mask: np.ndarray,
    scoring: Scoring,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the scoring matrix one row (item word) at a time.

    Each cell packs its score in the high 32 bits and its alignment's start in the low 32, so no
    traceback is needed. Horizontal gaps use a cumulative maximum over the row, offset by the
    linear gap penalty.
    """
    match = scoring.match << 32
    mismatch = -scoring.mismatch << 32
    gap = scoring.gap << 32
    initial_row = np.arange(passages.shape[1] + 1)
    pairs = np.arange(len(items))
    gap_costs = initial_row * gap
    row = np.tile(initial_row, (len(items), 1))
    best = np.zeros(len(items), np.int64)
    ends = np.zeros(len(items), np.int64)
    for word, is_valid in zip(items.T, item_mask.T, strict=True):
        is_match = (passages == word[:, None]) & passage_mask
        diagonal = row[:, :-1] + np.where(is_match, match, mismatch)
        row -= gap
        np.maximum(row[:, 1:], diagonal, out=row[:, 1:])
        row = (
            np.maximum.accumulate(np.maximum(row, initial_row) + gap_costs, axis=1)
            - gap_costs
        )
        end = (row >> 32).argmax(axis=1)
        improved = is_valid & (row[pairs, end] >> 32 > best >> 32)
        best[improved], ends[improved] = row[pairs, end][improved], end[improved]
    return best >> 32, best & 0xFFFFFFFF, ends
