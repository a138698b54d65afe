"""Word tokenization and n-gram hashing for batches of texts.

Words are dictionary-encoded first, so anything that depends only on the word itself is computed
once per batch instead of once per occurrence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from sessionflow.llm.ragged import (
    from_lists,
    lengths_to_offsets,
    reduce_lists,
    concat_ranges,
    to_lists,
    whole,
)


@dataclass(frozen=True)
class Words:
    """Text `i` consists of the `vocabulary` entries `ids[offsets[i]:offsets[i + 1]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def vocabulary_hashes(self) -> np.ndarray:
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word that is stable across batches."""
        return self.vocabulary_hashes()[self.ids]

    def total(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum `vocab_values`, given per vocabulary entry, over the words of each text."""
        return reduce_lists(np.add, vocab_values[self.ids], self.offsets)


def encode_words(tokens: pa.ListArray) -> Words:
    """Dictionary-encode lists of strings, dropping empty strings."""
    encoded = pc.dictionary_encode(tokens.flatten())
    ids = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
    empty_indices = np.flatnonzero(ids == pc.index(encoded.dictionary, "").as_py())
    return Words(
        encoded.dictionary,
        np.delete(ids, empty_indices),
        offsets - empty_indices.searchsorted(offsets),
    )


def split_on_whitespace(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Tokenize texts on ASCII whitespace."""
    return encode_words(pc.ascii_split_whitespace(whole(texts)))


def extract_normalized_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Tokenize texts into lower-cased runs of letters, marks and digits, ignoring punctuation."""
    raw_words = split_on_whitespace(texts)
    lowered = pc.utf8_lower(raw_words.vocabulary)
    has_non_alnum = pc.invert(pc.utf8_is_alnum(lowered))
    cleaned = pc.replace_substring_regex(
        lowered.filter(has_non_alnum), r"[^\pL\pM\pN]+", " "
    )
    normalized = split_on_whitespace(
        pc.replace_with_mask(lowered, has_non_alnum, cleaned)
    )
    offsets, ids = from_lists(
        to_lists(normalized.offsets, normalized.ids).take(raw_words.ids)
    )
    return Words(normalized.vocabulary, ids, offsets[raw_words.offsets])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with full avalanche."""
    mixed = values ^ values >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def extend(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Compute n-gram hashes from the hashes of their prefixes and last words."""
    return mix64(prefix_hashes) + word_hashes


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, size: int, keep_short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and hashes of each text's n-grams of `size` words, in order.

    With `keep_short`, a non-empty text shorter than `size` yields one n-gram of all its words.
    """
    lengths, starts = np.diff(offsets), offsets[:-1]
    ngrams = hashes.copy()
    for step in range(1, size):
        short_text_starts = starts[(lengths > 0) & (lengths <= step)]
        short_text_hashes = ngrams[short_text_starts]
        ngrams[:-step] = extend(ngrams[:-step], hashes[step:])
        ngrams[short_text_starts] = short_text_hashes
    counts = np.maximum(lengths - size + 1, keep_short & (lengths > 0))
    return lengths_to_offsets(counts), ngrams[concat_ranges(starts, counts)]
