import zlib
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from sessionflow.llm import plans, recurrent, toxicity
from sessionflow.llm.toxicity import (
    TrainingSample,
    drop_toxic,
    toxicity_scores,
    train_toxicity,
)
from sessionflow.llm.toxicity_model import (
    Network,
    Windows,
    fit_toxicity,
    loss_slopes,
    text_probabilities,
)
from sessionflow.llm.words import extract_normalized_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_rows,
    create_corpus_df,
    enumerate_texts,
    generate_words,
    stored,
)
from tests.support import make_df

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Synthetic insults for these tests.
INSULTS = ["snarfblat", "snarfblot", "snarfblut", "snarfblits"]


def insert_insult(words, position, insult=INSULTS[0]):
    return [*words[:position], insult, *words[position:]]


@pytest.fixture(scope="module")
def model(spark):
    texts = [generate_words(n, 5 + n % 120) for n in range(400)]
    texts[::4] = [
        insert_insult(text, n, INSULTS[n % 4]) for n, text in enumerate(texts[::4])
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (400, 1),
        (401, 0),
        (None, 1),
    ]
    documents = create_corpus_df(spark, enumerate_texts([*texts, None, ""]))
    return train_toxicity(documents, make_df(spark, labels, LABEL_SCHEMA))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = recurrent.initial_weights(3, 2, rng)
    weights = {
        name: rng.normal(size=values.shape) for name, values in initial_weights.items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    labels = np.array([0, 1, 1])
    window_mask = np.array([[True, False], [True, True], [True, False]])
    token_mask = np.arange(5)[:, None] < np.array([5, 1, 3, 4])

    def compute_loss():
        probabilities = text_probabilities(
            recurrent.logits(weights, inputs, token_mask), window_mask
        )
        return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))

    loss_grad_fn = partial(loss_slopes, filled=window_mask, labels=labels)
    weight_grads, input_grads = recurrent.gradients(
        weights, inputs, token_mask, loss_grad_fn
    )
    for values, grads in [
        (inputs, input_grads),
        *((weights[n], weight_grads[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert grads[index] == pytest.approx(
                (compute_loss() - base_loss) / 1e-7, abs=1e-5
            )
            values[index] -= 1e-7


def test_windows_overlap_and_cover_every_word_of_source_text():
    texts = [[f"t{length}w{n}" for n in range(length)] for length in range(100)]
    words = extract_normalized_words(pa.array(map(" ".join, texts)))
    windows = Windows.over(words, Network())
    vocabulary = np.array(words.vocabulary)
    _, ids, token_mask, scored_mask = windows.read(slice(None))
    assert (
        ids.T[scored_mask.T].tolist() == words.ids.tolist()
        and token_mask[scored_mask].all()
    )
    for text_index, text in enumerate(texts):
        window_indices = np.flatnonzero(windows.texts == text_index)
        window_words = [
            set(vocabulary[ids[token_mask[:, window], window]])
            for window in window_indices
        ]
        assert set().union(*window_words) == set(text)
        assert all(
            len(left & right) >= 8
            for left, right in zip(window_words, window_words[1:])
        )


def test_detects_single_insult_at_any_position_and_with_unseen_spelling(model):
    clean_words = generate_words("unseen", 90)
    texts = [
        clean_words,
        *(insert_insult(clean_words, position) for position in range(91)),
    ]
    texts += [
        insert_insult(clean_words, 40, insult)
        for insult in ("SNARFBLAT!", "snarfblattery")
    ]
    scores = model.scores(pa.array(map(" ".join, texts)))
    assert scores[0] < 0.5 <= scores[1:].min()


def test_ambiguous_word_is_toxic_only_when_repeated_regardless_of_padding():
    def make_text(seed, insult_count):
        words = generate_words(seed, 200)
        for position in range(seed % 60, 60 * insult_count, 60):
            words = insert_insult(words, position)
        return " ".join(words)

    insult_counts = [0, 0, 1, 3] * 100
    texts = pa.array(make_text(*case) for case in enumerate(insult_counts))
    model = fit_toxicity(texts, (np.array(insult_counts) > 1).astype(int), Network())
    benign_texts, toxic_texts = (
        [make_text(seed, n) for seed in range(500, 560)] for n in (1, 3)
    )
    assert (
        model.scores(pa.array(benign_texts)).max()
        < 0.5
        <= model.scores(pa.array(toxic_texts)).min()
    )
    padding = " ".join(generate_words("padding", 20_000))
    assert model.scores(pa.array([f"{padding} {toxic_texts[0]} {padding}"]))[0] >= 0.5


def test_edge_case_rows_are_scored_and_filtered_by_text_only(spark, model):
    long_doc_words = generate_words("long", 150_000)
    clean_rows = [
        *enumerate_texts(EDGE_CASE_TEXTS),
        (50, " ".join(long_doc_words)),
        (None, "fine words"),
        (3, "one"),
    ]
    toxic_rows = [
        (50, " ".join([*long_doc_words, INSULTS[1]])),
        (None, f"w0001 {INSULTS[2]} w0002"),
    ]
    documents = create_corpus_df(spark, clean_rows + toxic_rows)
    scores = toxicity_scores(documents, model).collect()
    assert len(scores) == len(clean_rows + toxic_rows)
    assert [dict(scores)[doc_id] for doc_id in range(3)] == [0, 0, 0]
    filtered = drop_toxic(documents, model)
    assert filtered.columns == documents.columns
    assert sort_rows(filtered.select("doc_id", "text")) == sort_rows(clean_rows)
    assert toxicity_scores(create_corpus_df(spark, []), model).count() == 0


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(1, 0)], 0), ([(1, 1), (2, 0)], 1)]
)
def test_handles_empty_or_single_class_training_data(spark, labels, score):
    documents = create_corpus_df(spark, [(1, "some words"), (2, None)])
    model = train_toxicity(documents, make_df(spark, labels, LABEL_SCHEMA))
    assert sort_rows(toxicity_scores(documents, model)) == [(1, score), (2, 0)]


def test_training_sample_respects_size_limits(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "fit_toxicity", lambda texts, labels, _: labels.tolist()
    )
    documents = create_corpus_df(
        spark, enumerate_texts(f"{n:010d}" for n in range(200))
    )
    labels = make_df(spark, [(n, n % 2) for n in range(1000)], LABEL_SCHEMA)
    assert (
        sorted(train_toxicity(documents, labels, TrainingSample(3, 5)))
        == [0] * 5 + [1] * 3
    )
    assert len(train_toxicity(documents, labels, TrainingSample(text_bytes=205))) == 20


def test_plan_predicts_held_out_labels(spark, large_data):
    labels_by_id = dict(stored(large_data, "labels", "doc_id", "toxic"))
    rows = plans.toxicity_classifier(spark, large_data).collect()
    assert len(rows) == len(stored(large_data, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    for label, min_recall in ((0, 0.98), (1, 0.85)):
        held_out_rows = [
            row
            for row in rows
            if row.held_out and labels_by_id.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > min_recall
