import random

import numpy as np
import pytest

from sessionflow.llm import decontamination, plans
from sessionflow.llm.alignment import Scoring, align
from sessionflow.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_overlaps,
)
from sessionflow.llm.ragged import lengths_to_offsets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_rows,
    create_corpus_df,
    edited,
    enumerate_texts,
    tokenize_lowercase,
    generate_words,
    stored,
)
from tests.support import make_df

STOCK_PHRASE = "which of the following is".split()
ITEM = STOCK_PHRASE + generate_words("item", 35)
SHORT_ITEM = generate_words("short", 6)
LONG_ITEM = generate_words("long", 90)


def benchmark(spark, rows):
    return make_df(spark, rows, "item_id bigint, text string")


def smith_waterman_score(item, passage, scoring=Scoring()):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            diagonal_score = prev_row[j] + (
                scoring.match if item_word == passage_word else -scoring.mismatch
            )
            row.append(
                max(
                    0,
                    diagonal_score,
                    prev_row[j + 1] - scoring.gap,
                    row[-1] - scoring.gap,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


@pytest.mark.parametrize("scoring", [Scoring(), Scoring(3, 2, 4)])
def test_batched_alignment_matches_reference_smith_waterman(scoring):
    rng = random.Random(0)
    items, passages = (
        [rng.choices(range(4), k=rng.randint(0, max_length)) for _ in range(300)]
        for max_length in (12, 40)
    )
    ragged_inputs = [
        (
            lengths_to_offsets(np.array([len(words) for words in sequences])),
            np.array(sum(sequences, [])),
        )
        for sequences in (items, passages)
    ]
    for item, passage, (score, start, end) in zip(
        items, passages, align(*ragged_inputs, scoring).T
    ):
        assert score == smith_waterman_score(item, passage, scoring)
        assert score == smith_waterman_score(item, passage[start:end], scoring)


@pytest.mark.parametrize(
    "sieve_bits", [27, 6], ids=["fine sieve", "sieve that passes everything"]
)
def test_find_overlaps_matches_brute_force_alignment(spark, monkeypatch, sieve_bits):
    monkeypatch.setattr(decontamination, "_MAX_SIEVE_BITS", sieve_bits)
    leaked_passages = [
        ITEM,
        [f"“{word.upper()}”," for word in ITEM],
        edited(ITEM, 10, 1),
        ["other" if i % 4 == 3 else word for i, word in enumerate(ITEM)],
        ITEM[:12] + generate_words("inserted", 9) + ITEM[12:25] + ITEM[29:],
        ITEM[:20] + generate_words("between", 700) + ITEM + SHORT_ITEM,
        LONG_ITEM[40:53],
    ]
    clean_passages = [LONG_ITEM[40:50], STOCK_PHRASE, SHORT_ITEM[:5], ITEM[::-1]]
    texts = [
        generate_words(n, 30 * n) + passage + generate_words(-n, 20)
        for n, passage in enumerate(leaked_passages + clean_passages)
    ]
    rows = enumerate_texts([*texts, *EDGE_CASE_TEXTS])
    items = enumerate_texts([ITEM, SHORT_ITEM, LONG_ITEM])
    expected = [
        (doc_id, item_id, score)
        for doc_id, text in rows
        for (item_id, item), min_score in zip(items, (26, 12, 26), strict=True)
        if (
            score := smith_waterman_score(
                tokenize_lowercase(item), tokenize_lowercase(text)
            )
        )
        >= min_score
    ]
    edge_case_items = [items[0], (7, None), (8, ""), (9, "two words")]
    overlaps_df = find_overlaps(
        create_corpus_df(spark, rows + rows[:2]),
        benchmark(spark, items + edge_case_items),
    )
    assert sort_rows(overlaps_df.select("doc_id", "item_id", "score")) == sort_rows(
        expected
    )
    assert {doc_id for doc_id, *_ in expected} == set(range(len(leaked_passages)))
    exact_match_df = overlaps_df.filter("doc_id = 1").select(
        "similarity", "start_word", "end_word"
    )
    assert sort_rows(exact_match_df) == [(1.0, 30, 70)]


def test_seeding_keeps_frequent_leaks_and_skips_boilerplate(spark, monkeypatch):
    aligned_doc_ids = []
    original_aligned = decontamination._aligned

    def spy_aligned(candidates_df, scoring):
        aligned_doc_ids.extend(
            row.doc_id for row in candidates_df.select("doc_id").distinct().collect()
        )
        return original_aligned(candidates_df, scoring)

    monkeypatch.setattr(decontamination, "_aligned", spy_aligned)
    reworded = ["other" if i % 4 == 0 else word for i, word in enumerate(ITEM)]
    quotes = [[f"own{n}", *LONG_ITEM[40:53], f"own{n}"] for n in range(50)]
    rows = enumerate_texts(
        [reworded] * 50 + quotes + [[*STOCK_PHRASE, f"own{n}"] for n in range(400)]
    )
    overlaps_df = find_overlaps(
        create_corpus_df(spark, rows),
        benchmark(spark, enumerate_texts([ITEM, LONG_ITEM])),
    )
    assert (
        sorted(aligned_doc_ids)
        == sorted(row.doc_id for row in overlaps_df.collect())
        == list(range(100))
    )


def test_detects_leaks_regardless_of_document_frequency(spark):
    # Synthetic leaks. The last one shares only a single trigram with its benchmark item.
    items = [
        generate_words("edited", 40),
        generate_words("quoted", 20),
        generate_words("sparse", 50),
    ]
    leaks = [
        ["other" if i % 4 == 3 else word for i, word in enumerate(items[0])],
        items[1][5:15],
        ["other" if i % 2 and i > 2 else word for i, word in enumerate(items[2])],
    ]
    rows, expected = [], []
    for item_id, (item, leak) in enumerate(zip(items, leaks, strict=True)):
        for doc_id in range(100 * item_id, 100 * item_id + 100):
            leak_variant = [
                f"own{doc_id}" if word == "other" else word for word in leak
            ]
            words = (
                generate_words(f"before {doc_id}", 30)
                + leak_variant
                + generate_words(f"after {doc_id}", 30)
            )
            rows.append((doc_id, " ".join(words)))
            expected.append((doc_id, item_id, smith_waterman_score(item, words)))
    overlaps_df = find_overlaps(
        create_corpus_df(spark, rows), benchmark(spark, enumerate_texts(items))
    )
    assert sort_rows(overlaps_df.groupBy("item_id").count()) == [
        (0, 100),
        (1, 100),
        (2, 100),
    ]
    assert sort_rows(overlaps_df.select("doc_id", "item_id", "score")) == sort_rows(
        expected
    )


def test_rows_with_null_or_duplicate_ids_are_checked_independently(spark):
    leaked_text = " ".join(ITEM)
    long_text = " ".join(generate_words("very long", 100_000) + ITEM)
    documents_df = create_corpus_df(
        spark,
        [
            (1, leaked_text),
            (1, leaked_text),
            (1, "clean"),
            (None, long_text),
            (None, None),
        ],
    )
    benchmark_df = benchmark(spark, [(5, leaked_text), (4, leaked_text)])
    report_df = contamination_report(documents_df, benchmark_df).select(
        "doc_id", "n_items", "item_id"
    )
    assert sort_rows(report_df) == [
        (1, 0, None),
        (1, 2, 4),
        (1, 2, 4),
        (None, 0, None),
        (None, 2, 4),
    ]
    clean_df = drop_contaminated(documents_df, benchmark_df)
    assert clean_df.columns == documents_df.columns
    assert sort_rows(clean_df.select("doc_id", "text")) == [(1, "clean"), (None, None)]


@pytest.mark.parametrize(
    ("rows", "items"), [([], enumerate_texts([ITEM])), (enumerate_texts([ITEM]), [])]
)
def test_empty_corpus_or_benchmark_has_no_overlaps(spark, rows, items):
    assert (
        find_overlaps(create_corpus_df(spark, rows), benchmark(spark, items)).count()
        == 0
    )


def test_plan_flags_exactly_the_documents_containing_a_benchmark_item(
    spark, medium_data
):
    items = [
        " ".join(tokenize_lowercase(text))
        for (text,) in stored(medium_data, "benchmark", "text")
    ]
    rows = stored(medium_data, "documents", "doc_id", "text")
    texts_by_id = {doc_id: " ".join(tokenize_lowercase(text)) for doc_id, text in rows}
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in texts_by_id.items()
    ]
    report_df = plans.benchmark_contamination(spark, medium_data)
    assert any(is_contaminated for _, is_contaminated in expected)
    assert sort_rows(report_df.select("doc_id", "contaminated")) == sort_rows(expected)
