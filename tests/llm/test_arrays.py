"""Test the array helpers against pure-Python reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sessionflow.llm import ragged
from sessionflow.llm.batches import Blocks, slice_by_size
from sessionflow.llm.corpus import select_clean_texts
from sessionflow.llm.words import (
    ngram_hashes,
    extract_normalized_words,
    split_on_whitespace,
)
from tests.llm.support import WORD_PATTERN, sort_rows, tokenize_lowercase

TEXTS = st.lists(st.text("ab É,\n\t\x0b\u00a0\u0301日1", max_size=12), max_size=6)


def spelled(words):
    vocabulary = words.vocabulary.to_pylist()
    return [
        [vocabulary[i] for i in ids]
        for ids in np.split(words.ids, words.offsets[1:])[:-1]
    ]


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**63 - 1), max_size=5), max_size=5))
def test_pack_numbers_round_trip(lists):
    offsets = ragged.lengths_to_offsets(
        np.array([len(numbers) for numbers in lists], np.int64)
    )
    values = np.array([number for numbers in lists for number in numbers], np.int64)
    unpacked = ragged.unpack_numbers(ragged.pack_numbers(offsets, values))
    assert [array.tolist() for array in unpacked] == [offsets.tolist(), values.tolist()]


@settings(deadline=None)
@given(TEXTS)
def test_word_tokenization_matches_regex(texts):
    column = pa.array(texts, pa.string())
    assert spelled(split_on_whitespace(column)) == [
        WORD_PATTERN.findall(text) for text in texts
    ]
    assert spelled(extract_normalized_words(column)) == [
        tokenize_lowercase(text) for text in texts
    ]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4), st.booleans())
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, ngram_size, keep_short):
    ngrams = []
    for words in map(WORD_PATTERN.findall, texts):
        num_ngrams = max(len(words) - ngram_size + 1, keep_short and bool(words))
        ngrams += [
            tuple(words[start : start + ngram_size]) for start in range(num_ngrams)
        ]
    words = split_on_whitespace(pa.array(texts, pa.string()))
    _, hashes = ngram_hashes(words.hashes(), words.offsets, ngram_size, keep_short)
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 50)), st.integers(1, 40))
def test_slice_by_size_covers_all_rows_within_budget(sizes, budget):
    batches = [
        sizes[row_slice]
        for row_slice in slice_by_size(np.array(sizes, np.int64), budget)
    ]
    assert [size for batch in batches for size in batch] == sizes
    assert all(sum(batch[:-1]) <= budget for batch in batches)


@pytest.mark.parametrize("doc_id", ["id", "7", "NULL", "IF(id % 3 = 0, NULL, id)"])
def test_duplicate_texts_are_distributed_evenly_across_blocks(spark, doc_id):
    duplicates_df = spark.range(20_000).selectExpr(
        f"{doc_id} AS doc_id", "'the very same text' AS text"
    )
    blocks = Blocks.of(duplicates_df, block_bytes=70_000)
    block_sizes = [
        row["count"] for row in blocks.rows.groupBy("block").count().collect()
    ]
    assert len(block_sizes) == blocks.count == 10
    assert max(block_sizes) < 1.1 * 2_000
    assert sort_rows(blocks.rows.drop("block")) == sort_rows(duplicates_df)


def test_invalid_utf8_is_replaced(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    malformed_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert select_clean_texts(malformed_df).first() == (1, "a\ufffdb")
