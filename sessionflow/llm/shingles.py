"""Per-document word shingle sets, pruned to what a set similarity join needs."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sessionflow.llm.batches import Blocks, Columns
from sessionflow.llm.corpus import MIB
from sessionflow.llm.count_tables import (
    KeySpace,
    build_count_table,
    count_block_ngrams,
    join_counts,
    map_counted_blocks,
)
from sessionflow.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    reduce_lists,
    run_offsets,
    to_binary,
    to_lists,
)
from sessionflow.llm.words import mix64, ngram_hashes, split_on_whitespace


@dataclass(frozen=True)
class JaccardRule:
    """Two texts match when the Jaccard similarity of their shingle sets is at least `threshold`.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text with fewer than
    `shingle_words` words forms a single shingle, and a text with no words never matches.
    `block_bytes` and `group_cells` limit per-task memory and do not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_bytes: int = 8 * MIB
    group_cells: int = 1 << 23

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie in (0, 1]"
            )

    def least_overlap(self, union_size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for two sets with this union size to match."""
        return _min_overlap(self._ratio, union_size)

    def least_overlap_with_larger(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for a set of this size to match one at least as large."""
        return _min_overlap(2 * self._ratio / (1 + self._ratio), size)

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def shingle_sets(documents: DataFrame, rule: JaccardRule) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `digest`, `shared` and two prefix lengths per input row.

    `shared` holds the 64-bit hashes of shingles that also occur in other rows, rarest first; the
    rest cannot be in any intersection. By prefix filtering (Xiao et al., 2008), two matching sets
    share a shingle among the first `n_probes` of the larger and the first `n_anchors` of the
    smaller. `digest` is null if a set shares too few shingles with the corpus to match anything.
    Identical sets have the same digest, and `shared` is populated for only one of them per block.
    """
    blocks = Blocks.of(documents, rule.block_bytes)
    # Short keys are safe: a hash collision only overestimates a shingle's frequency.
    key_space = KeySpace.sized_for(blocks, spare_bits=3)

    def build_shingle_sets(block: pa.Table, corpus_counts: np.ndarray) -> Columns:
        offsets, shingles = _distinct_shingles(block, rule)
        sizes = np.diff(offsets)
        doc_freq = corpus_counts[
            np.unique(key_space.keys(shingles), return_inverse=True)[1]
        ]
        n_shared = reduce_lists(np.add, doc_freq > 1, offsets)
        n_probes = n_shared - rule.least_overlap(sizes) + 1
        is_candidate = (n_probes > 0) & (sizes > 0)

        digests = _digests(offsets, shingles)
        emit_mask = np.zeros(len(sizes), bool)
        emit_mask[np.unique(digests, axis=0, return_index=True)[1]] = True
        emit_mask &= is_candidate
        doc_indices = parent_indices(sizes)
        indices = np.flatnonzero(emit_mask[doc_indices] & (doc_freq > 1))
        indices = indices[np.lexsort((doc_freq[indices], doc_indices[indices]))]
        digest = to_binary(np.arange(len(sizes) + 1) * 16, digests.ravel())
        return {
            "doc_id": block["doc_id"],
            "n_shingles": sizes,
            "digest": pc.if_else(is_candidate, digest, None),
            "n_probes": n_probes,
            "n_anchors": np.maximum(
                n_shared - rule.least_overlap_with_larger(sizes) + 1, 0
            ),
            "shared": to_lists(
                lengths_to_offsets(n_shared * emit_mask),
                shingles[indices].view(np.int64),
            ),
        }

    counts = count_block_ngrams(
        blocks, key_space, lambda block: _distinct_shingles(block, rule)[1]
    )
    joined = join_counts(counts, build_count_table(counts, key_space, min_count=2))
    schema = (
        "doc_id long, n_shingles long, digest binary, "
        "n_probes long, n_anchors long, shared array<long>"
    )
    return map_counted_blocks(blocks, joined, build_shingle_sets, schema)


def _min_overlap(ratio: Fraction, sizes: np.ndarray) -> np.ndarray:
    return -(-sizes.astype(np.int64) * ratio.numerator // ratio.denominator)


def _distinct_shingles(
    block: pa.Table, rule: JaccardRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and the sorted, deduplicated shingle hashes of each text."""
    words = split_on_whitespace(pc.ascii_lower(block["text"]))
    offsets, hashes = ngram_hashes(
        words.hashes(), words.offsets, rule.shingle_words, True
    )
    for doc_hashes in np.split(hashes, offsets[1:-1]):
        doc_hashes.sort()
    run_starts = run_offsets(parent_indices(np.diff(offsets)), hashes)[:-1]
    return run_starts.searchsorted(offsets), hashes[run_starts]


def _digests(offsets: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Return a digest of each set, made of two independent 64-bit hash sums."""
    mixed = mix64(shingles)
    return np.stack(
        [reduce_lists(np.add, h, offsets) for h in (mixed, mix64(mixed))], axis=1
    )
