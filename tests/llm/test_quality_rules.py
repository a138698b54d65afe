import random
import re
from collections import Counter

import numpy as np
import pytest

from sessionflow.llm import plans, quantiles
from sessionflow.llm.quality_rules import drop_low_quality, evaluate_quality
from sessionflow.llm.text_counts import COUNTS, text_counts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    sort_rows,
    create_corpus_df,
    enumerate_texts,
    generate_words,
    stored,
)
from tests.support import make_df

GROUP_COLUMNS = ", lang string, source string"


def reference_counts(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_words_with_symbols(seed, count):
    return [
        word + "#" * (index < count)
        for index, word in enumerate(generate_words(seed, 100))
    ]


def test_text_counts_match_python_reference_without_shuffle(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aab  \n\r#é", k=rng.randrange(60))) for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\nx\r\nx\n \n \nx",
        generate_words(0, 60_000, vocabulary=40),
    ]
    documents = make_df(spark, enumerate_texts(texts), "doc_id bigint, text string")
    counts = text_counts(documents.coalesce(2), "doc_id")
    assert sort_rows(counts) == sort_rows(
        (doc_id, *reference_counts(text)) for doc_id, text in enumerate_texts(texts)
    )
    assert not re.search(
        "Exchange|Python|Arrow", counts._jdf.queryExecution().simpleString()
    )


def test_merged_sketches_match_single_sketch_and_meet_relative_error_bound(spark):
    values = [0.0] * 300 + np.random.default_rng(0).lognormal(0, 3, 2700).tolist()
    rows = [("all", n % 7, value) for n, value in enumerate([*values, None])]
    rows = make_df(spark, rows, "key string, part int, value double")
    merged = quantiles.merge(quantiles.sketch(rows, ["key", "part"], "value"), ["key"])
    assert sort_rows(merged) == sort_rows(quantiles.sketch(rows, ["key"], "value"))
    ranks = {"a": 0.05, "b": 0.25, "c": 0.5, "d": 0.99, "e": 1.0}
    _, weight, *estimated = quantiles.quantiles(merged, ["key"], **ranks).first()
    exact = np.quantile(values, list(ranks.values()), method="inverted_cdf")
    assert (weight, estimated) == (
        3000,
        pytest.approx(exact, rel=quantiles.RELATIVE_ERROR),
    )


def test_outliers_are_detected_per_group(spark):
    def make_group_rows(lang, source, first_id, texts):
        return [(*row, lang, source) for row in enumerate_texts(texts, first_id)]

    code = make_words_with_symbols("code", 40)
    long_words = [word * 2 for word in generate_words("long", 100)]
    rows = [
        *make_group_rows(
            "en", "news", 1000, (generate_words(n, 100) for n in range(900))
        ),
        *make_group_rows(
            "en",
            None,
            2000,
            (make_words_with_symbols(n, 30 + n % 20) for n in range(120)),
        ),
        *make_group_rows(
            "fi",
            "news",
            3000,
            ([word * 2 for word in generate_words(n, 100)] for n in range(120)),
        ),
        *make_group_rows("en", "news", 0, [code, long_words]),
        *make_group_rows("en", None, 2, [code]),
        *make_group_rows("fi", "news", 3, [long_words, generate_words("short", 100)]),
        *make_group_rows("fi", "small source", 5, [long_words]),
        *make_group_rows(None, "news", 6, [long_words, generate_words("short", 100)]),
    ]
    evaluated = evaluate_quality(create_corpus_df(spark, rows, GROUP_COLUMNS))
    assert sort_rows(evaluated.filter("NOT kept").select("doc_id", "outliers")) == [
        (0, ["n_symbols"]),
        (1, ["word_chars"]),
        (4, ["word_chars"]),
        (6, ["word_chars"]),
    ]


def test_outlier_threshold_falls_back_only_when_group_spread_is_zero(spark):
    def make_padded_text(seed, extra_chars):
        return "x" * extra_chars + " ".join(generate_words(seed, 100))

    narrow_spread = enumerate_texts(
        (make_padded_text(n, n % 20) for n in range(120)), 1000
    )
    zero_spread = enumerate_texts((generate_words(n, 100) for n in range(120)), 2000)
    narrow_spread_candidate, zero_spread_candidate = enumerate_texts(
        [make_padded_text("long", 140)] * 2
    )
    rows = [(*row, "en", "narrow") for row in [*narrow_spread, narrow_spread_candidate]]
    rows += [(*row, "en", "flat") for row in [*zero_spread, zero_spread_candidate]]
    evaluated = evaluate_quality(create_corpus_df(spark, rows, GROUP_COLUMNS))
    assert sort_rows(evaluated.filter("NOT kept").select("doc_id", "outliers")) == [
        (0, ["word_chars"])
    ]


def test_duplicate_lines_are_normalized_by_line_count(spark):
    def make_ten_line_text(seed, duplicate_count):
        unique_lines = [
            " ".join(generate_words((seed, line), 40))
            for line in range(9 - duplicate_count)
        ]
        return "\n\n".join(unique_lines + ["again"] * (duplicate_count + 1))

    news = enumerate_texts([make_ten_line_text("over", 4), make_ten_line_text("on", 3)])
    news += enumerate_texts((make_ten_line_text(n, 0) for n in range(120)), 1000)
    songs = enumerate_texts(
        (make_ten_line_text(n, 2 + n % 4) for n in range(120)), 2000
    )
    rows = [(*row, "en", "news") for row in news] + [
        (*row, "en", "songs") for row in songs
    ]
    evaluated = evaluate_quality(create_corpus_df(spark, rows, GROUP_COLUMNS))
    assert sort_rows(evaluated.filter("NOT kept").select("doc_id", "outliers")) == [
        (0, ["n_dup_lines"])
    ]


def test_base_rule_boundaries_with_null_and_duplicate_ids(spark):
    unique_words = [f"w{n:04d}" for n in range(100)]
    half_repeated = unique_words[:75] + unique_words[:25]
    over_half_repeated = unique_words[:73] + unique_words[:26]
    rows = [
        *enumerate_texts(
            [
                unique_words[:49],
                unique_words[:50],
                half_repeated,
                over_half_repeated,
                None,
            ]
        ),
        (1, ""),
        (None, " ".join(unique_words)),
    ]
    documents = create_corpus_df(
        spark, [(*row, None, None) for row in rows + rows[1:2]], GROUP_COLUMNS
    )
    failed = evaluate_quality(documents).filter("base_failed AND NOT kept")
    assert sort_rows(failed.select("doc_id", "n_words")) == [
        (0, 49),
        (1, 0),
        (3, 99),
        (4, 0),
    ]
    filtered = drop_low_quality(documents)
    assert filtered.columns == documents.columns
    assert sort_rows(filtered.select("doc_id", "text")) == sort_rows(
        [rows[1], rows[1], rows[2], rows[-1]]
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(create_corpus_df(spark, [], GROUP_COLUMNS)).count() == 0


def test_plan_matches_reference_counts_and_quality_labels(spark, medium_data):
    texts = stored(medium_data, "documents", "doc_id", "text")
    labels_by_id = dict(stored(medium_data, "labels", "doc_id", "quality"))
    evaluated = plans.quality_rules(spark, medium_data)
    assert sort_rows(evaluated.select("doc_id", *COUNTS)) == sort_rows(
        (i, *reference_counts(t)) for i, t in texts
    )
    rows = [
        row
        for row in evaluated.collect()
        if row.doc_id in labels_by_id and not row.base_failed
    ]
    assert np.mean([row.kept == labels_by_id[row.doc_id] for row in rows]) > 0.99
