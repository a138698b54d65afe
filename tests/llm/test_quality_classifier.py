import zlib

import numpy as np
import pyarrow as pa
import pytest

from sessionflow.llm import plans
from sessionflow.llm.boosting import Boosting, fit_forest
from sessionflow.llm.labels import clean_labels
from sessionflow.llm.quality_classifier import quality_scores
from sessionflow.llm.text_features import text_features
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_rows,
    create_corpus_df,
    enumerate_texts,
    generate_words,
    stored,
)
from tests.support import make_df

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_forest_learns_feature_interaction_and_matches_per_tree_traversal():
    samples = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((samples[:, 0] > 0.3) ^ (samples[:, 2] > -0.2)).astype(int)
    forest = fit_forest(samples[:2000], labels[:2000], Boosting(trees=30))
    probabilities = forest.probabilities(samples[2000:])
    assert np.mean((probabilities >= 0.5) == labels[2000:]) > 0.97

    def traverse_tree(sample, split_features, thresholds, leaves):
        node = 0
        while node < len(split_features):
            node = 2 * node + (
                2 if sample[split_features[node]] > thresholds[node] else 1
            )
        return leaves[node - len(split_features)]

    trees = list(zip(forest.features, forest.thresholds, forest.leaves, strict=True))
    margins = [
        forest.base + sum(traverse_tree(sample, *tree) for tree in trees)
        for sample in samples[2000:2100]
    ]
    assert probabilities[:100] == pytest.approx(1 / (1 + np.exp(-np.array(margins))))


def test_text_features_are_independent_of_other_rows_in_batch():
    text = "Go go go!\nAB 12\nAB 12"
    single_features, batch_features = (
        text_features(pa.array(t)) for t in ([text], ["", "go AB 12", text, text, " "])
    )
    expected = {
        "words": 7,
        "lines": 3,
        "digits": 4 / 15,
        "upper_case_words": 2 / 7,
        "repeated_2grams": 1 / 6,
        "repeated_lines": 1 / 3,
    }
    assert {name: single_features[name][0] for name in expected} == pytest.approx(
        expected
    )
    assert all(
        batch_features[name][2] == single_features[name][0]
        and batch_features[name][0] == 0
        for name in single_features
    )


def test_drops_invalid_and_conflicting_labels(spark):
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 7),
        (5, 0),
        (5, None),
    ]
    assert sort_rows(clean_labels(make_df(spark, labels, LABEL_SCHEMA), "quality")) == [
        (1, 1),
        (5, 0),
    ]


def test_edge_case_rows_are_scored_by_text_only(spark):
    texts = [
        generate_words(n, 80) if n % 2 else ["BUY", "NOW!!", f"${n}"] * 25
        for n in range(80)
    ]
    edge_case_rows = [
        *enumerate_texts(
            [*EDGE_CASE_TEXTS, generate_words("long", 200_000)], first=100
        ),
        (None, ""),
        (0, ""),
    ]
    labels_df = make_df(spark, [(n, n % 2) for n in range(1, 60)], LABEL_SCHEMA)
    scores_df = quality_scores(
        create_corpus_df(spark, enumerate_texts(texts) + edge_case_rows),
        labels_df,
        max_training_rows=40,
    )
    scored_rows = scores_df.collect()
    scores_by_id = dict(scored_rows)
    assert len(scored_rows) == len(texts) + len(edge_case_rows)
    assert all(0 <= score <= 1 for _, score in scored_rows)
    assert [scores_by_id[n] > 0.7 for n in range(60, 80)] == [False, True] * 10
    assert scores_by_id[100] == scores_by_id[101] == scores_by_id[None]


def test_unmatched_labels_do_not_count_toward_max_training_rows(spark):
    texts = [
        generate_words(n, 80) if n % 2 else ["BUY", "NOW!!", f"${n}"] * 25
        for n in range(40)
    ]
    labels_df = spark.range(100_000).selectExpr("id AS doc_id", "id % 2 AS quality")
    scores_by_id = dict(
        sort_rows(
            quality_scores(
                create_corpus_df(spark, enumerate_texts(texts)),
                labels_df,
                max_training_rows=40,
            )
        )
    )
    assert [scores_by_id[n] > 0.7 for n in range(40)] == [False, True] * 20


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([(1, "a text")], [(1, 0.5)])]
)
def test_handles_empty_input_and_empty_labels(spark, rows, expected):
    assert (
        sort_rows(
            quality_scores(
                create_corpus_df(spark, rows), make_df(spark, [], LABEL_SCHEMA)
            )
        )
        == expected
    )


def test_plan_predicts_held_out_labels(spark, medium_data):
    labels_by_id = dict(stored(medium_data, "labels", "doc_id", "quality"))
    rows = plans.quality_classifier(spark, medium_data).collect()
    assert len(rows) == len(stored(medium_data, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    for expected_label in (0, 1):
        held_out_rows = [
            row
            for row in rows
            if row.held_out and labels_by_id.get(row.doc_id) == expected_label
        ]
        assert np.mean([row.predicted == expected_label for row in held_out_rows]) > 0.9
