"""Detect benchmark items in training documents, including edited or reworded copies.

Every n-gram of an item is a seed that is matched against the whole corpus. Passages around seed
hits are joined to the items containing those seeds, and each candidate pair is aligned unless it
shares too few words to reach the score threshold. Words are lowercased runs of letters and digits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.alignment import Scoring, align
from sessionflow.llm.batches import Columns, map_texts, releasing
from sessionflow.llm.corpus import row_key, select_clean_texts, without
from sessionflow.llm.ragged import (
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    to_lists,
)
from sessionflow.llm.words import ngram_hashes, extract_normalized_words
from sessionflow.operators.joins import skew_join
from sessionflow.runtime import Scratch, materialize

_MAX_SIEVE_BITS = 27


@dataclass(frozen=True)
class ContaminationRule:
    """Seed length and alignment score thresholds for contamination detection.

    Seeds are not filtered by frequency, because a widely leaked item is as frequent as a common
    phrase. A document's result therefore never depends on other documents.
    An alignment must score as high as an exact match of `min_share` of the item's words, capped
    at `enough_words` and with a minimum of `min_words` (or the whole item, if shorter).
    """

    seed_words: int = 3
    min_share: float = 0.5
    min_words: int = 8
    enough_words: int = 13
    scoring: Scoring = Scoring()

    def needed_score(self, item_words: Column) -> Column:
        capped_words = F.least(item_words * self.min_share, F.lit(self.enough_words))
        return (
            F.greatest(capped_words, F.least(item_words, F.lit(self.min_words)))
            * self.scoring.match
        )


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return the best alignment for each matching pair of document and benchmark item.

    `benchmark` has an integer `item_id` and a `text`. The result has `row_key`, `doc_id`,
    `item_id`, `score`, `similarity` (1 for a verbatim copy of the whole item), and the matched
    document span [`start_word`, `end_word`). Ties are broken by earliest span.

    Items and documents that are null or shorter than a seed never match. Both inputs are
    deduplicated, null ids are preserved, and the result is empty if either input is empty.
    """
    texts = select_clean_texts(documents)
    with Scratch(documents.sparkSession, "decontamination") as scratch:
        items = scratch.save(_tokenize_benchmark(benchmark, rule))
        max_item_words, num_ngrams = items.agg(
            F.max("item_words"), F.sum(F.size("grams"))
        ).first()
        hash_bits = min((num_ngrams or 0).bit_length() + 14, _MAX_SIEVE_BITS)
        seeds = scratch.save(_extract_seeds(items))
        passages = _extract_passages(
            texts,
            _build_bloom_filter(seeds, hash_bits),
            2 * (max_item_words or 0),
            rule,
        )
        candidates = _find_candidates(scratch.save(passages), seeds, items)
        min_score = rule.needed_score(F.col("item_words"))
        aligned = _aligned(
            candidates.filter(_score_upper_bound(rule.scoring) >= min_score),
            rule.scoring,
        )
        similarity = F.col("score") / (F.col("item_words") * rule.scoring.match)
        match_cols = ["start_word", "end_word", similarity.alias("similarity"), "score"]
        best_matches = (
            aligned.filter(F.col("score") >= min_score)
            .groupBy("row_key", "doc_id", "item_id")
            .agg(
                F.min(F.struct((-F.col("score")).alias("rank"), *match_cols)).alias(
                    "best"
                )
            )
            .select("row_key", "doc_id", "item_id", "best.*")
            .drop("rank")
        )
        return materialize(best_matches, "overlaps")


def contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the best overlap, if any, for each input row.

    Ties are broken by smallest `item_id`. See `find_overlaps` for other edge cases.
    """
    match_cols = ["item_id", "score", "similarity", "start_word", "end_word"]
    best_match = F.min(F.struct((-F.col("score")).alias("rank"), *match_cols))
    overlap_summary = (
        find_overlaps(documents, benchmark, rule)
        .groupBy("row_key")
        .agg(F.count("*").alias("n_items"), best_match.alias("best"))
    )
    doc_keys = select_clean_texts(documents).select(
        "doc_id", row_key().alias("row_key")
    )
    return skew_join(doc_keys, overlap_summary, "row_key", "left").select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        *(f"best.{name}" for name in match_cols),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop documents that `find_overlaps` matches to any benchmark item."""
    return without(documents, find_overlaps(documents, benchmark, rule))


def _tokenize_benchmark(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    def tokenize(batch: pa.RecordBatch) -> Columns:
        words = extract_normalized_words(batch["text"])
        hashes = words.hashes()
        offsets, ngrams = ngram_hashes(hashes, words.offsets, rule.seed_words)
        return {
            "item_key": batch["item_key"],
            "item_id": batch["doc_id"],
            "item_words": words.lengths,
            "item": to_lists(words.offsets, _truncate_hashes(hashes)),
            "grams": to_lists(offsets, ngrams.view(np.int64)),
        }

    texts = select_clean_texts(
        benchmark.select(F.col("item_id").alias("doc_id"), "text")
    ).distinct()
    schema = "item_key string, item_id long, item_words long, item array<int>, grams array<long>"
    return map_texts(texts.withColumn("item_key", row_key()), tokenize, schema)


def _extract_seeds(items: DataFrame) -> DataFrame:
    """Explode item n-grams into rows of `seed`, `item_key`, `item_words` and `item_place`."""
    return items.select(
        "item_key", "item_words", F.posexplode("grams").alias("item_place", "seed")
    )


def _extract_passages(
    texts: DataFrame,
    bloom_filter: Broadcast[np.ndarray],
    reach: int,
    rule: ContaminationRule,
) -> DataFrame:
    """Extract the spans within `reach` words of a Bloom filter hit, merging overlapping spans."""

    def extract(batch: pa.RecordBatch) -> Columns:
        words = extract_normalized_words(batch["text"])
        hashes = words.hashes()
        offsets, ngrams = ngram_hashes(hashes, words.offsets, rule.seed_words)
        hits = _probe_bloom_filter(bloom_filter.value, ngrams)
        row_idx = offsets.searchsorted(hits, side="right") - 1
        hit_pos = hits - offsets[row_idx]
        is_new_span = (np.diff(row_idx, prepend=-1) > 0) | (
            np.diff(hit_pos, prepend=0) > 2 * reach
        )
        hit_offsets = np.append(np.flatnonzero(is_new_span), len(hits))
        row_idx = row_idx[hit_offsets[:-1]]
        start = np.maximum(hit_pos[hit_offsets[:-1]] - reach, 0)
        length = (
            np.minimum(hit_pos[hit_offsets[1:] - 1] + reach, words.lengths[row_idx])
            - start
        )
        passage_hashes = hashes[concat_ranges(words.offsets[row_idx] + start, length)]
        return {
            "row_key": batch["row_key"].take(row_idx),
            "doc_id": batch["doc_id"].take(row_idx),
            "start": start,
            "passage": to_lists(
                lengths_to_offsets(length), _truncate_hashes(passage_hashes)
            ),
            "seeds": to_lists(hit_offsets, ngrams[hits].view(np.int64)),
            "places": to_lists(
                hit_offsets, hit_pos - np.repeat(start, np.diff(hit_offsets))
            ),
        }

    schema = (
        "row_key string, doc_id long, start long, "
        "passage array<int>, seeds array<long>, places array<long>"
    )
    return map_texts(texts.withColumn("row_key", row_key()), extract, schema)


def _find_candidates(
    passages: DataFrame, seeds: DataFrame, items: DataFrame
) -> DataFrame:
    """Pair each item with the passage windows located by its seed hits.

    Each hit implies a start position for the item. Start positions are grouped into buckets one
    item length wide. Each bucket yields a window, padded by that length on both sides to allow
    for insertions.
    """
    hit = F.inline(F.arrays_zip("seeds", "places")).alias("seed", "place")
    item_start = F.col("place") - F.col("item_place")
    item_length = F.col("item_words")
    windows = (
        passages.select("row_key", "start", hit)
        .join(seeds, "seed")
        .groupBy(
            "row_key",
            "start",
            "item_key",
            "item_words",
            F.floor(item_start / item_length),
        )
        .agg(
            F.greatest(F.min(item_start) - item_length, F.lit(0)).alias("low"),
            (F.max(item_start) + 2 * item_length).alias("high"),
        )
    )
    window = F.slice("passage", F.col("low") + 1, F.col("high") - F.col("low"))
    return (
        windows.join(passages, ["row_key", "start"])
        .select(
            "row_key",
            "doc_id",
            "item_key",
            (F.col("start") + F.col("low")).alias("start"),
            window.alias("window"),
        )
        .join(items.drop("grams"), "item_key")
    )


def _score_upper_bound(scoring: Scoring) -> Column:
    """Compute an upper bound on the alignment score of `item` and `window` in linear time.

    Only matches increase the score, and a word missing from the other sequence cannot match.
    """
    col_pairs = [("item", "window"), ("window", "item")]
    max_matches = (
        F.size(left) - F.size(F.array_except(left, right)) for left, right in col_pairs
    )
    return F.least(*max_matches) * scoring.match


def _aligned(candidates: DataFrame, scoring: Scoring) -> DataFrame:
    @releasing
    def align_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        items = from_lists(batch["item"])
        windows = from_lists(batch["window"])
        scores, starts, ends = align(items, windows, scoring)
        offsets = batch["start"].to_numpy()
        input_cols = {
            name: batch[name] for name in ("row_key", "doc_id", "item_id", "item_words")
        }
        match_cols = {
            "score": scores,
            "start_word": offsets + starts,
            "end_word": offsets + ends,
        }
        return pa.record_batch(input_cols | match_cols)

    schema = (
        "row_key string, doc_id long, item_id long, item_words long, "
        "score long, start_word long, end_word long"
    )
    return candidates.mapInArrow(lambda batches: map(align_batch, batches), schema)


def _build_bloom_filter(seeds: DataFrame, bits: int) -> Broadcast[np.ndarray]:
    """Build and broadcast a single-hash Bloom filter of seeds, at most 16 MiB for any benchmark.

    It only serves to prune most of the corpus before the joins, which drop any false positives.
    """
    bit_index = F.pmod("seed", F.lit(1 << bits))
    bitmasks = (
        seeds.groupBy(F.shiftright(bit_index, 6).alias("cell"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(seed & 63))")).alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(1 << bits - 6, np.int64)
    bloom_filter[bitmasks["cell"].to_numpy()] = bitmasks["bits"].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(bloom_filter)


def _probe_bloom_filter(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be seeds."""
    signed = hashes.view(np.int64)
    return np.flatnonzero(
        bloom_filter[signed >> 6 & len(bloom_filter) - 1] >> (signed & 63) & 1
    )


def _truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    """Truncate hashes to 32 bits, which is enough to distinguish words within one alignment."""
    return hashes.astype(np.uint32).view(np.int32)
