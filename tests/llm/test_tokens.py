"""Compare token IDs and counts with the tokenizer libraries' output on unchunked texts."""

import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from sessionflow.llm import plans, tokenizing
from sessionflow.llm.token_counts import count_tokens
from sessionflow.llm.tokenizing import load_tokenizer, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_rows,
    create_corpus_df,
    enumerate_texts,
    generate_words,
    stored,
)

TOKENIZER_FILES = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
TEXT_FRAGMENTS = [
    *" " * 6,
    *"\n\r\t\u00a0\u3000\u0301▁'s.<1é日я😀",
    "the",
    "Word",
    "<|endoftext|>",
    "</s>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=5
)


@cache
def library(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def loaded(name):
    return load_tokenizer(Path(tokenizer_path(name)).read_bytes())


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_chunking_at_every_safe_boundary_preserves_token_ids(name, texts):
    tokenizer = loaded(name)
    column = pa.array(texts, pa.string())
    expected = [library(name)(text) for text in texts]
    offsets, ids = tokenizer.encode(column)
    assert [part.tolist() for part in np.split(ids, offsets[1:])[:-1]] == expected
    assert tokenizer.lengths(column, chunk_chars=1).tolist() == [
        len(ids) for ids in expected
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_long_text_is_encoded_in_evenly_sized_batches(name, monkeypatch):
    tokenizer, batches = loaded(name), []

    def record_chunk_sizes(chunks):
        batches.append([len(chunk) for chunk in chunks])
        return chunks

    monkeypatch.setattr(tokenizer, "encode_batch", record_chunk_sizes)
    tokenizer.lengths(pa.array(["short text"] * 5_000 + ["long text " * 100_000]))
    batch_sizes = [sum(batch) for batch in batches]
    assert max(map(max, batches)) < tokenizing.CHUNK_CHARS + 10
    assert 0.8 * max(batch_sizes) < min(batch_sizes) < tokenizing.ENCODE_BYTES


def test_text_is_not_chunked_when_tokens_may_span_spaces():
    config = json.loads(Path(tokenizer_path("byte_bpe_50k.json")).read_text())
    config["pre_tokenizer"]["use_regex"] = False
    assert list(load_tokenizer(json.dumps(config).encode()).chunks("a b c", 1)) == [
        "a b c"
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_tokens_in_edge_case_rows(spark, name):
    rows = [
        *enumerate_texts([*EDGE_CASE_TEXTS, generate_words(0, 60_000), "日本" * 9_000]),
        (None, "x"),
        (3, "one"),
    ]
    expected = [
        (i, len((text or "").encode()), len(library(name)(text or "")))
        for i, text in rows
    ]
    assert sort_rows(
        count_tokens(create_corpus_df(spark, rows), tokenizer_path(name))
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(
            create_corpus_df(spark, []), tokenizer_path(TOKENIZER_FILES[0])
        ).count()
        == 0
    )


def test_plan_flags_texts_over_token_limit(spark, small_data):
    rows = stored(small_data, "documents", "doc_id", "text")
    counts = [
        (i, len(text.encode()), len(library(TOKENIZER_FILES[0])(text)))
        for i, text in rows
    ]
    assert sort_rows(plans.token_counts(spark, small_data)) == sort_rows(
        (*c, c[2] > 4096) for c in counts
    )
