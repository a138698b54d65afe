"""Stupid-backoff scores (Brants et al., 2007), computed by joining n-grams to their counts.

    S(w | context) = count(context w) / count(context)    if that n-gram was seen
                   = backoff * S(w | shorter context)     otherwise

The count of the empty context is the total word count N. An unseen word scores `backoff / (N + 1)`.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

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
    parent_indices,
    reduce_lists,
    run_offsets,
    concat_ranges,
)
from sessionflow.llm.words import Words, ngram_hashes, extract_normalized_words


@dataclass(frozen=True)
class BackoffModel:
    """Configuration for the stupid-backoff model.

    Counts are keyed by hash. Collisions inflate the count of at most one n-gram in
    `2 ** spare_bits`.
    """

    order: int = 3
    backoff: float = 0.4
    spare_bits: int = 18
    block_bytes: int = 8 * MIB

    def __post_init__(self) -> None:
        if self.order < 1 or not 0 < self.backoff <= 1:
            raise ValueError(
                "the order must be positive, and the backoff factor in (0, 1]"
            )


def backoff_scores(
    documents: DataFrame,
    model: BackoffModel = BackoffModel(),
    training: DataFrame | None = None,
) -> DataFrame:
    """Score each document with a stupid-backoff n-gram model.

    Returns one row per input row with `doc_id`, `n_words`, `n_backoffs`, `log10_score` and
    `perplexity`. `n_backoffs` is the number of words that backed off to a shorter context.

    Counts come from all of `training`. If it is omitted, scoring is leave-one-out: each row is
    scored against all other rows of `documents`, including its duplicates, because counting its
    own n-grams would make any text score well. Words are lowercased runs of letters and digits,
    and the first words of a text use the shorter context available.

    A text with no words scores 0 and has a null perplexity. Null and duplicate ids pass through.
    Empty input returns an empty DataFrame.
    """
    blocks = Blocks.of(documents, model.block_bytes)
    training_blocks = (
        [] if training is None else [Blocks.of(training, model.block_bytes)]
    )
    key_space = KeySpace.sized_for(
        blocks, *training_blocks, spare_bits=model.spare_bits
    )
    leave_one_out = training is None

    def extract_ngrams(block: pa.Table) -> np.ndarray:
        return np.concatenate(
            _ngrams(extract_normalized_words(block["text"]), model.order)
        )

    def score_block(block: pa.Table, totals: np.ndarray) -> Columns:
        words = extract_normalized_words(block["text"])
        keys = [key_space.keys(hashes) for hashes in _ngrams(words, model.order)]
        counts = _occurrence_counts(words, keys, totals, leave_one_out)
        scores, backed_off = _word_scores(words, counts, model.backoff)
        return {
            "doc_id": block["doc_id"],
            "n_words": words.lengths,
            "n_backoffs": reduce_lists(np.add, backed_off, words.offsets),
            "log10_score": reduce_lists(np.add, scores, words.offsets),
        }

    block_counts = count_block_ngrams(blocks, key_space, extract_ngrams)
    if leave_one_out:
        # Prune n-grams that occur once, since their leave-one-out count is always zero.
        counts = build_count_table(block_counts, key_space, min_count=2)
    else:
        counts = build_count_table(
            count_block_ngrams(training_blocks[0], key_space, extract_ngrams), key_space
        )
    schema = "doc_id long, n_words long, n_backoffs long, log10_score double"
    scored = map_counted_blocks(
        blocks, join_counts(block_counts, counts), score_block, schema
    )
    return scored.withColumn(
        "perplexity", F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    )


def _ngrams(words: Words, order: int) -> list[np.ndarray]:
    """Return n-gram hashes for each n from 0 to `order`. The empty n-gram occurs once per word."""
    hashes = words.hashes()
    higher_order = (
        ngram_hashes(hashes, words.offsets, n)[1] for n in range(2, order + 1)
    )
    return [np.zeros_like(hashes), hashes, *higher_order]


def _occurrence_counts(
    words: Words, keys: list[np.ndarray], totals: np.ndarray, leave_one_out: bool
) -> list[np.ndarray]:
    """Return the corpus count of every n-gram in text order, as one array per n-gram size.

    With `leave_one_out`, occurrences within the same document are subtracted.
    """
    distinct_keys = np.sort(np.concatenate(keys))
    distinct_keys = distinct_keys[run_offsets(distinct_keys)[:-1]]
    counts = []
    for n, ngram_keys in enumerate(keys):
        doc_idx = parent_indices(np.clip(words.lengths - n + 1, 0, words.lengths))
        sort_idx = np.argsort(ngram_keys, kind="stable")
        runs = run_offsets(ngram_keys[sort_idx], doc_idx[sort_idx])
        in_doc_counts = np.diff(runs)
        corpus_counts = totals[
            distinct_keys.searchsorted(ngram_keys[sort_idx[runs[:-1]]])
        ]
        counts.append(np.empty_like(ngram_keys))
        counts[-1][sort_idx] = np.repeat(
            (
                np.maximum(corpus_counts - in_doc_counts, 0)
                if leave_one_out
                else corpus_counts
            ),
            in_doc_counts,
        )
    return counts


def _word_scores(
    words: Words, counts: list[np.ndarray], backoff: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's log10 score and whether the longest n-gram ending at it is unseen."""
    positions = concat_ranges(1, words.lengths)
    scores = 1 / (counts[0] + 1)
    backed_off = np.ones(len(positions), bool)
    context_counts = counts[0]
    for n, ngram_counts in enumerate(counts[1:], start=1):
        end_idx = np.flatnonzero(positions >= n)
        seen = ngram_counts > 0
        ratio = ngram_counts / np.maximum(
            context_counts[end_idx], np.maximum(ngram_counts, 1)
        )
        scores[end_idx] = np.where(seen, ratio, backoff * scores[end_idx])
        backed_off[end_idx] = ~seen
        context_counts = np.zeros(len(positions) + 1, np.int64)
        context_counts[end_idx + 1] = ngram_counts
    return np.log10(scores), backed_off
