"""The toxicity network: word and subword features, sliding windows and training.

Each word is represented by its own embedding and the mean embedding of its character n-grams. Each
embedding is paired with a count-based prior, the evidence: a shrunk log odds ratio measuring how
strongly the word, or its most predictive n-gram, is associated with the sample's toxic texts. This
lets the network learn from a few dozen examples.

Labels apply to whole texts, so training uses multiple-instance learning: a text is scored by
summing over a bag of its top-scoring windows. One clear insult is enough to flag a text, while
ambiguous words need support from each other. The score is independent of text length, so padding
with clean text cannot dilute it. Training starts from the windows with the most evidence, and after
each epoch adds those that the network scores highest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sessionflow.llm import recurrent
from sessionflow.llm.batches import release_memory
from sessionflow.llm.boosting import sigmoid
from sessionflow.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    parent_indices,
    reduce_lists,
    concat_ranges,
)
from sessionflow.llm.words import Words, extend, extract_normalized_words

_GRAM_MASKS = np.array([(1 << 8 * size) - 1 for size in (5, 8)], np.uint64)
_FOLDS = 8
_FALSE_POSITIVE_WEIGHT = 5
_CLEAN_LOGIT_BIAS = 5.0
_WINDOWS_PER_BATCH = 512


@dataclass(frozen=True)
class Network:
    """Windowing, GRU and training settings. Windows of `window` words start every `stride` words.

    A text is scored on its top `worst_windows` windows. During training, a fraction `thinning` of
    the toxic texts keeps only one window, and a fraction `word_dropout` of the windows uses only
    character n-gram features. This teaches the network to handle isolated insults and
    out-of-vocabulary words.
    """

    window: int = 32
    stride: int = 24
    worst_windows: int = 4
    embedding: int = 4
    units: int = 12
    passes: int = 4
    steps_per_pass: int = 100
    batch: int = 48
    learning_rate: float = 0.02
    embedding_rate: float = 0.05
    word_dropout: float = 0.15
    thinning: float = 0.2
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError("windows must leave out no word")


class WindowBatch(NamedTuple):
    """Each window's text index, plus word ids and masks of shape (step, window).

    `present` marks non-padding words, and `judged` marks the words that the window scores.
    """

    texts: np.ndarray
    ids: np.ndarray
    present: np.ndarray
    judged: np.ndarray


@dataclass(frozen=True)
class Windows:
    """Overlapping windows that cover every word. A text's last window is aligned with its end.

    Adjacent windows split their overlap at `borders`. Each scores its own half and uses the other
    as context, so no word is counted twice.
    """

    texts: np.ndarray
    starts: np.ndarray
    borders: np.ndarray
    words: Words
    network: Network

    @classmethod
    def over(cls, words: Words, network: Network) -> Windows:
        excess = np.maximum(words.lengths - network.window, 0)
        counts = -(-excess // network.stride) + (words.lengths > 0)
        texts = parent_indices(counts)
        window_numbers = concat_ranges(0, counts)
        starts = words.offsets[texts] + np.minimum(
            window_numbers * network.stride, excess[texts]
        )
        midpoints = (np.roll(starts, 1) + network.window + starts) // 2
        borders = np.append(
            np.where(window_numbers > 0, midpoints, starts), len(words.ids)
        )
        return cls(texts, starts, borders, words, network)

    def read(self, indices: np.ndarray | slice) -> WindowBatch:
        return self._read_from(indices, self.starts[indices])

    def read_shifted(
        self, indices: np.ndarray, rng: np.random.Generator
    ) -> WindowBatch:
        """Randomly shift each window around the words it scores, to avoid positional bias."""
        texts = self.texts[indices]
        offsets = self.words.offsets
        size = self.network.window
        min_starts = np.maximum(self.borders[indices + 1] - size, offsets[texts])
        max_starts = np.clip(
            offsets[texts + 1] - size, min_starts, self.borders[indices]
        )
        return self._read_from(
            indices, rng.integers(min_starts, max_starts, endpoint=True)
        )

    def _read_from(
        self, indices: np.ndarray | slice, starts: np.ndarray
    ) -> WindowBatch:
        texts = self.texts[indices]
        positions = starts + np.arange(self.network.window)[:, None]
        present = positions < self.words.offsets[texts + 1]
        score_mask = (positions >= self.borders[:-1][indices]) & (
            positions < self.borders[1:][indices]
        )
        return WindowBatch(
            texts, self.words.ids.take(positions, mode="clip"), present, score_mask
        )

    def batches(self) -> Iterator[WindowBatch]:
        for start in range(0, len(self.starts), _WINDOWS_PER_BATCH):
            yield self.read(slice(start, start + _WINDOWS_PER_BATCH))

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return one row per text with its top window indices by score, padded with -1."""
        order = np.lexsort((-scores, self.texts))
        ranks = concat_ranges(0, np.bincount(self.texts))
        bags = np.full((len(self.words.lengths), self.network.worst_windows), -1)
        in_top_k = ranks < self.network.worst_windows
        bags[self.texts[in_top_k], ranks[in_top_k]] = order[in_top_k]
        return bags


def text_probabilities(logits: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Pool window `logits` into one probability per text. `filled` marks the occupied bag slots."""
    window_scores = np.zeros(filled.shape)
    window_scores[filled] = np.logaddexp(0, logits)
    return sigmoid(window_scores.sum(axis=1) - _CLEAN_LOGIT_BIAS)


def loss_slopes(
    logits: np.ndarray, filled: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the gradient of the mean log loss of `text_probabilities` with respect to `logits`."""
    errors = (text_probabilities(logits, filled) - labels) / len(labels)
    return np.repeat(errors, filled.sum(axis=1)) * sigmoid(logits)


@dataclass(frozen=True)
class Lexicon:
    """Lookup table of embeddings and evidence by key. The last row is for unknown keys."""

    keys: pa.Array
    embeddings: np.ndarray
    evidence: np.ndarray

    def rows(self, keys: np.ndarray) -> np.ndarray:
        return pc.index_in(keys, self.keys).fill_null(len(self.keys)).to_numpy()


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. If the sample lacked a class, it has no weights and predicts `prior`."""

    network: Network
    prior: float
    lexicons: tuple[Lexicon, ...] = ()
    weights: recurrent.Weights | None = None

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic. A text without words scores 0."""
        words = extract_normalized_words(texts)
        if self.weights is None or not len(words.ids):
            return np.where(words.lengths > 0, self.prior, 0.0)
        embeddings, evidence = [], []
        for lexicon, (offsets, keys) in zip(
            self.lexicons, _word_and_subword_keys(words), strict=True
        ):
            rows = lexicon.rows(keys)
            embeddings.append(_mean_pool_rows(lexicon.embeddings, offsets, rows))
            evidence.append(reduce_lists(np.maximum, lexicon.evidence[rows], offsets))
        features = np.column_stack(embeddings + evidence)
        windows = Windows.over(words, self.network)
        batch_logits = [
            recurrent.logits(
                self.weights,
                features.take(ids, axis=0) * present[..., None],
                score_mask,
            )
            for _, ids, present, score_mask in windows.batches()
        ]
        logits = np.concatenate(batch_logits)
        bags = windows.worst(logits)
        return text_probabilities(logits[bags[bags >= 0]], bags >= 0) * (
            words.lengths > 0
        )


def fit_toxicity(
    texts: pa.Array, labels: np.ndarray, network: Network
) -> ToxicityModel:
    words = extract_normalized_words(texts)
    release_memory()
    nonempty_labels = labels[words.lengths > 0]
    prior = float(nonempty_labels.sum() / max(len(nonempty_labels), 1))
    if prior in (0, 1):
        return ToxicityModel(network, prior)
    trainer = _Trainer(words, labels, network)
    evidence_bags = logit_bags = trainer.windows.worst(trainer.window_evidence())
    max_probs = np.zeros(len(labels))
    for epoch in range(network.passes):
        if epoch:
            logits = trainer.window_logits()
            logit_bags = trainer.windows.worst(logits)
            max_probs = np.maximum(
                max_probs,
                text_probabilities(
                    logits[logit_bags[logit_bags >= 0]], logit_bags >= 0
                ),
            )
        for bags in trainer.draw_batches(
            np.stack([evidence_bags, logit_bags]), max_probs
        ):
            trainer.step(bags, slowdown=2**epoch)
    return ToxicityModel(network, prior, tuple(trainer.lexicons), trainer.weights)


class _Trainer:
    """Trains the network on out-of-fold evidence, so that training texts resemble unseen ones."""

    def __init__(self, words: Words, labels: np.ndarray, network: Network) -> None:
        self.network, self.labels = network, labels
        self.windows = Windows.over(words, network)
        self.random = np.random.default_rng(network.seed)
        self.folds = np.argsort(np.argsort(labels, kind="stable")) % _FOLDS
        self.lexicons = []
        self.spellings = []
        fold_evidence = []
        context_counts = _count_word_contexts(words, self.folds, labels)
        for offsets, keys in _word_and_subword_keys(words):
            lexicon, evidence = _learn_lexicon(
                offsets, keys, context_counts, network.embedding
            )
            self.lexicons.append(lexicon)
            self.spellings.append((offsets, lexicon.rows(keys)))
            fold_evidence.append(evidence)
        self.evidence = np.stack(fold_evidence, axis=-1)
        num_features = len(self.lexicons) * (network.embedding + 1)
        self.weights = recurrent.initial_weights(
            num_features, network.units, self.random
        )
        self.optimizer = recurrent.Adam(self.weights)

    def window_evidence(self) -> np.ndarray:
        """Return the maximum evidence among the words that each window scores."""
        batch_evidence = [
            (self.evidence[self.folds[texts], ids].sum(axis=-1) * score_mask).max(
                axis=0
            )
            for texts, ids, _, score_mask in self.windows.batches()
        ]
        return np.concatenate(batch_evidence)

    def window_logits(self) -> np.ndarray:
        embeddings = self._embed(self.spellings)
        batch_logits = [
            recurrent.logits(
                self.weights,
                self._inputs(embeddings[ids], texts, ids, present),
                score_mask,
            )
            for texts, ids, present, score_mask in self.windows.batches()
        ]
        return np.concatenate(batch_logits)

    def draw_batches(self, candidate_bags: np.ndarray, probs: np.ndarray) -> np.ndarray:
        """Sample batches from the two sets of `candidate_bags`, oversampling false positives."""
        false_positive_boost = _FALSE_POSITIVE_WEIGHT * probs * (self.labels == 0)
        weights = (1 + false_positive_boost) * (self.windows.words.lengths > 0)
        shape = (self.network.steps_per_pass, self.network.batch)
        texts = self.random.choice(len(weights), shape, p=weights / weights.sum())
        bags = candidate_bags[
            self.random.integers(len(candidate_bags), size=shape), texts
        ]
        bags[
            self.random.random(shape) < self.network.thinning * self.labels[texts], 1:
        ] = -1
        return bags

    def step(self, bags: np.ndarray, slowdown: float) -> None:
        """Update the network weights and the embeddings used, given one bag of windows per text."""
        network, filled = self.network, bags >= 0
        texts, ids, present, score_mask = self.windows.read_shifted(
            bags[filled], self.random
        )
        lexicon_rows = [_take_lists(*lists, ids.ravel()) for lists in self.spellings]
        embeddings = self._embed(lexicon_rows).reshape(*ids.shape, -1)
        inputs = self._inputs(embeddings, texts, ids, present)

        input_mask = np.repeat(present[..., None], inputs.shape[-1], axis=-1)
        dropout_windows = np.flatnonzero(
            self.random.random(len(texts)) < network.word_dropout
        )
        word_features = [*range(network.embedding), embeddings.shape[-1]]
        input_mask[:, dropout_windows[:, None], word_features] = False
        labels = self.labels[self.windows.texts[bags[:, 0]]]
        loss_grad_fn = partial(loss_slopes, filled=filled, labels=labels)
        weight_grads, input_grads = recurrent.gradients(
            self.weights, inputs * input_mask, score_mask, loss_grad_fn
        )
        self.optimizer.step(weight_grads, network.learning_rate / slowdown)

        embedding_grads = (input_grads * input_mask).reshape(ids.size, -1)[
            :, : embeddings.shape[-1]
        ]
        updates = np.split(
            embedding_grads * (network.embedding_rate / slowdown),
            len(lexicon_rows),
            axis=1,
        )
        for lexicon, (offsets, rows), update in zip(
            self.lexicons, lexicon_rows, updates, strict=True
        ):
            counts = np.diff(offsets)
            for column, column_update in zip(
                lexicon.embeddings.T, update.T, strict=True
            ):
                np.subtract.at(
                    column,
                    rows,
                    np.repeat((column_update / counts).astype("f"), counts),
                )

    def _embed(self, lexicon_rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        pairs = zip(self.lexicons, lexicon_rows, strict=True)
        return np.column_stack(
            [_mean_pool_rows(lexicon.embeddings, *lists) for lexicon, lists in pairs]
        )

    def _inputs(
        self,
        embeddings: np.ndarray,
        texts: np.ndarray,
        ids: np.ndarray,
        present: np.ndarray,
    ) -> np.ndarray:
        evidence = self.evidence[self.folds[texts], ids]
        return np.concatenate([embeddings, evidence], axis=-1) * present[..., None]


def _word_and_subword_keys(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (offsets, keys) pairs for the vocabulary's word hashes and character n-grams.

    An n-gram is 5 or 8 consecutive bytes of the word, padded with a leading space and trailing
    zeros.
    """
    padded = pc.binary_join_element_wise(
        " ", words.vocabulary.cast(pa.string()), "\0" * 8, ""
    )
    offsets, data = from_binary(padded)
    counts = np.maximum(np.diff(offsets) - 11, 1)
    sliding_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    ngrams = sliding_view[concat_ranges(offsets[:-1], counts), None] & _GRAM_MASKS
    return [
        (np.arange(len(padded) + 1), words.vocabulary_hashes()),
        (lengths_to_offsets(counts * len(_GRAM_MASKS)), ngrams.ravel()),
    ]


def _count_word_contexts(
    words: Words, folds: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Count distinct (previous word, next word) contexts by fold, label and vocabulary entry.

    With raw counts, near-duplicates of one toxic text would inflate the evidence of all its words.
    """
    vocab_size = len(words.vocabulary)
    ids = words.ids.astype(np.uint64)
    fold_labels = np.repeat((2 * folds + labels).astype(np.uint8), words.lengths)
    context_hashes = extend(
        extend(extend(np.roll(ids, 1), ids), np.roll(ids, -1)), fold_labels & 1
    )
    first_indices = np.unique(context_hashes, return_index=True)[1]
    bins = (
        fold_labels[first_indices].astype(np.int64) * vocab_size
        + words.ids[first_indices]
    )
    return (
        np.bincount(bins, minlength=2 * _FOLDS * vocab_size)
        .astype("f")
        .reshape(_FOLDS, 2, vocab_size)
    )


def _learn_lexicon(
    offsets: np.ndarray,
    keys: np.ndarray,
    context_counts: np.ndarray,
    embedding_dim: int,
) -> tuple[Lexicon, np.ndarray]:
    """Return the lexicon of keys seen at least twice, and each word's out-of-fold evidence."""
    encoded = pc.dictionary_encode(keys)
    word_ids = parent_indices(np.diff(offsets))
    rows = encoded.indices.to_numpy()
    label_counts = context_counts.sum(axis=0)
    prior_odds = label_counts[1].sum() / label_counts[0].sum()

    def sum_by_key(counts: np.ndarray) -> np.ndarray:
        return np.stack(
            [np.bincount(rows, word_counts[word_ids]) for word_counts in counts]
        )

    out_of_fold = (
        _shrunk_log_odds(sum_by_key(label_counts - held_out), prior_odds)[rows]
        for held_out in context_counts
    )
    fold_evidence = np.stack(
        [reduce_lists(np.maximum, evidence, offsets) for evidence in out_of_fold]
    )
    counts = sum_by_key(label_counts)
    is_frequent = counts.sum(axis=0) > 1
    evidence = np.pad(_shrunk_log_odds(counts[:, is_frequent], prior_odds), (0, 1))
    embeddings = np.zeros((len(evidence), embedding_dim), np.float32)
    return (
        Lexicon(encoded.dictionary.filter(is_frequent), embeddings, evidence),
        fold_evidence,
    )


def _shrunk_log_odds(counts: np.ndarray, prior_odds: float) -> np.ndarray:
    """Return half the excess of the toxic-to-clean log odds ratio over its standard error."""
    clean, toxic = counts
    log_odds_ratio = np.log((toxic / prior_odds + 1) / (clean + 1))
    std_error = np.sqrt(1 / (toxic + 0.25) + 1 / (clean + 1))
    return (np.maximum(log_odds_ratio - std_error, 0) * (toxic > 1) / 2).astype(
        np.float32
    )


def _mean_pool_rows(
    table: np.ndarray, offsets: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    sums = [
        reduce_lists(np.add, column, offsets) for column in table.take(rows, axis=0).T
    ]
    return np.column_stack(sums) / np.diff(offsets).astype(table.dtype)[:, None]


def _take_lists(
    offsets: np.ndarray, values: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    lengths = offsets[indices + 1] - offsets[indices]
    return lengths_to_offsets(lengths), values[concat_ranges(offsets[indices], lengths)]
