import math
from collections import Counter

import pytest

from sessionflow.llm import plans
from sessionflow.llm.language_model import BackoffModel, backoff_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    enumerate_texts,
    tokenize_lowercase,
    generate_words,
    stored,
)
from tests.support import assert_same_rows, get_final_plan, make_df

COLUMNS = (
    "doc_id long, n_words long, n_backoffs long, log10_score double, perplexity double"
)
ROWS = [
    *enumerate_texts(
        [
            *EDGE_CASE_TEXTS,
            *(generate_words(seed, 60, vocabulary=25) for seed in range(40)),
        ]
    ),
    *[(77, "a repeated row a repeated row")] * 2,
    (None, "a row without an id"),
    (-1, " ".join(generate_words("long", 40_000, vocabulary=60))),
]


def count_ngrams(text, order):
    words = tokenize_lowercase(text)
    ends = range(1, len(words) + 1)
    return Counter(
        tuple(words[end - n : end]) for end in ends for n in range(min(order, end) + 1)
    )


def brute_force_scores(rows, order=3, backoff=0.4, training=None):
    counts = Counter()
    for _, text in rows if training is None else training:
        counts.update(count_ngrams(text, order))

    def score_ngram(ngram, held_out_counts):
        if not ngram:
            return 1 / (counts[ngram] - held_out_counts[ngram] + 1)
        if counts[ngram] > held_out_counts[ngram]:
            return (counts[ngram] - held_out_counts[ngram]) / (
                counts[ngram[:-1]] - held_out_counts[ngram[:-1]]
            )
        return backoff * score_ngram(ngram[1:], held_out_counts)

    for doc_id, text in rows:
        words, held_out_counts = tokenize_lowercase(text), count_ngrams(
            text if training is None else "", order
        )
        ngrams = [
            tuple(words[max(0, end - order) : end]) for end in range(1, len(words) + 1)
        ]
        log10_score = sum(
            math.log10(score_ngram(ngram, held_out_counts)) for ngram in ngrams
        )
        num_backoffs = sum(counts[ngram] == held_out_counts[ngram] for ngram in ngrams)
        yield doc_id, len(words), num_backoffs, log10_score, (
            10 ** (-log10_score / len(words)) if words else None
        )


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(3, 9_000), (1, 1 << 20), (4, 100_000)]
)
def test_backoff_scores_match_brute_force(spark, order, block_bytes):
    scores_df = backoff_scores(
        create_corpus_df(spark, ROWS), BackoffModel(order, block_bytes=block_bytes)
    )
    assert_same_rows(
        scores_df, make_df(spark, brute_force_scores(ROWS, order), COLUMNS)
    )


@pytest.mark.parametrize("training", [ROWS[5:30], []], ids=["some texts", "no texts"])
def test_supports_separate_training_corpus(spark, training):
    scores_df = backoff_scores(
        create_corpus_df(spark, ROWS[:-1]), training=create_corpus_df(spark, training)
    )
    assert_same_rows(
        scores_df,
        make_df(spark, brute_force_scores(ROWS[:-1], training=training), COLUMNS),
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "...")], [(1, "alone")]])
def test_handles_empty_and_minimal_corpora(spark, rows):
    assert_same_rows(
        backoff_scores(create_corpus_df(spark, rows)),
        make_df(spark, brute_force_scores(rows), COLUMNS),
    )


def test_plan_scores_every_document_and_reuses_text_and_ngram_shuffles(
    spark, small_data
):
    scores_df = plans.language_model_scores(spark, small_data)
    expected = brute_force_scores(stored(small_data, "documents", "doc_id", "text"))
    assert_same_rows(scores_df, make_df(spark, expected, COLUMNS))
    assert get_final_plan(scores_df).count("- ReusedExchange") == 2
