"""Document-level text features for the quality classifier."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sessionflow.llm.ragged import (
    from_binary,
    parent_indices,
    reduce_lists,
    run_offsets,
)
from sessionflow.llm.words import encode_words, ngram_hashes, split_on_whitespace

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@\\^_`{|}~",
    "punctuation": string.punctuation,
}


def text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute length, character class, word class and repetition features for each text.

    Ratios with a zero denominator are 0.
    """
    words = split_on_whitespace(texts)
    lines = encode_words(pc.split_pattern(texts, "\n"))
    vocabulary = words.vocabulary
    hashes = words.hashes()
    word_lengths = pc.utf8_length(vocabulary).to_numpy().astype(np.int64)
    n_words = words.lengths
    n_chars = words.total(word_lengths)
    mean_length = _safe_ratio(n_chars, n_words)
    features = {
        "words": n_words,
        "lines": lines.lengths,
        "words_per_line": _safe_ratio(n_words, lines.lengths),
        "mean_word_length": mean_length,
        "word_length_variance": _safe_ratio(words.total(word_lengths**2), n_words)
        - mean_length**2,
    }

    offsets, vocab_bytes = from_binary(vocabulary)
    for name, chars in _CHARACTER_CLASSES.items():
        in_class = np.isin(np.arange(256), list(chars.encode()))
        counts_per_word = reduce_lists(np.add, in_class[vocab_bytes], offsets)
        features[name] = _safe_ratio(words.total(counts_per_word), n_chars)

    word_classes = {
        "short_words": word_lengths <= 3,
        "long_words": word_lengths > 15,
        "alphabetic_words": pc.utf8_is_alpha(vocabulary),
        "upper_case_words": pc.utf8_is_upper(vocabulary),
        "title_case_words": pc.utf8_is_title(vocabulary),
    }
    for name, mask in word_classes.items():
        features[name] = _safe_ratio(words.total(np.asarray(mask)), n_words)

    ngrams = {f"{n}grams": ngram_hashes(hashes, words.offsets, n) for n in (1, 2, 5)}
    for name, hashed in (ngrams | {"lines": (lines.offsets, lines.hashes())}).items():
        features[f"repeated_{name}"], features[f"commonest_of_{name}"] = (
            _repetition_ratios(*hashed)
        )
    return features


def _repetition_ratios(
    offsets: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two duplicate ratios over each text's n-gram or line hashes.

    The first counts all repeats of an earlier hash; the second, only those of the most frequent.
    """
    lengths = np.diff(offsets)
    index_bits = len(offsets).bit_length()
    keys = (
        parent_indices(lengths).astype(np.uint64) << 64 - index_bits
        | hashes >> index_bits
    )
    runs = run_offsets(np.sort(keys))
    repeats = np.diff(runs) - 1
    doc_offsets = runs.searchsorted(offsets)
    n_repeats, max_repeats = (
        reduce_lists(op, repeats, doc_offsets) for op in (np.add, np.maximum)
    )
    return _safe_ratio(n_repeats, lengths), _safe_ratio(max_repeats, lengths)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
