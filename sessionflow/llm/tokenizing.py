"""A common interface for public tokenizers, with text chunking at safe split points.

A split is safe if encoding the two sides separately gives the same token ids as encoding the whole
text. Texts are not chunked unless this can be verified from the tokenizer file.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from sessionflow.llm.batches import slice_by_size, slice_texts_by_size
from sessionflow.llm.corpus import MIB
from sessionflow.llm.ragged import (
    from_binary,
    from_lists,
    lengths_to_offsets,
    to_binary,
    to_lists,
)

CHUNK_CHARS = 8192
ENCODE_BYTES = 1 << 18

_SPACE_BETWEEN_WORDS = re.compile(r"(?<=\w) (?=\w)")


class Tokenizer:
    """Base tokenizer. Encodes without BOS, EOS or padding tokens, and never truncates."""

    cuts_at_spaces: bool
    adds_leading_space = False

    def encode_batch(self, texts: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def chunks(self, text: str, size: int) -> Iterator[str]:
        """Split `text` at the first safe split point after every `size` characters."""
        start = 0
        while self.cuts_at_spaces and (
            space := _SPACE_BETWEEN_WORDS.search(text, start + size)
        ):
            yield text[start : space.start()]
            start = space.start() + self.adds_leading_space
        yield text[start:]

    def lengths(self, texts: pa.Array, chunk_chars: int = CHUNK_CHARS) -> np.ndarray:
        """Return the token count of each text. Token ids are discarded after each batch."""
        lengths = np.zeros(len(texts), np.int64)
        for doc_indices, ids in self._encoded_chunks(texts, chunk_chars):
            np.add.at(lengths, doc_indices, [len(chunk) for chunk in ids])
        return lengths

    def encode(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and a flat array of token ids."""
        lengths = np.zeros(len(texts), np.int64)
        parts = [np.empty(0, np.uint32)]
        for doc_indices, ids in self._encoded_chunks(texts, CHUNK_CHARS):
            np.add.at(lengths, doc_indices, [len(chunk) for chunk in ids])
            parts.append(np.fromiter(chain.from_iterable(ids), np.uint32))
        return lengths_to_offsets(lengths), np.concatenate(parts)

    def _encoded_chunks(
        self, texts: pa.Array | pa.ChunkedArray, chunk_chars: int
    ) -> Iterator[tuple[np.ndarray, list[list[int]]]]:
        """Yield each chunk's source text index and token ids, in batches of similar byte size."""
        for rows in slice_texts_by_size(texts):
            doc_chunks = [
                list(self.chunks(text, chunk_chars)) for text in texts[rows].to_pylist()
            ]
            doc_indices = np.repeat(
                np.arange(rows.start, rows.stop), [len(c) for c in doc_chunks]
            )
            chunks = list(chain.from_iterable(doc_chunks))
            sizes = np.array([len(chunk.encode()) for chunk in chunks])
            for batch in slice_by_size(sizes, ENCODE_BYTES):
                yield doc_indices[batch], self.encode_batch(chunks[batch])


class PieceTokenizer(Tokenizer):
    """A SentencePiece tokenizer. Texts can be split at spaces if no piece spans a word boundary."""

    def __init__(self, model: bytes) -> None:
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = self._processor.id_to_piece(list(range(len(self._processor))))
        normalized = self._processor.normalize("a")
        self.adds_leading_space = normalized == "▁a"
        no_cross_word_pieces = all("▁" not in piece.lstrip("▁") for piece in pieces)
        self.cuts_at_spaces = self.adds_leading_space and no_cross_word_pieces

    def encode_batch(self, texts: list[str]) -> list[list[int]]:
        return self._processor.encode(texts, num_threads=1)


class JsonTokenizer(Tokenizer):
    """A tokenizer loaded from a Hugging Face `tokenizers` JSON file.

    Special tokens that appear in a text are encoded as their ids, matching the library's default.
    """

    def __init__(self, config: dict) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_str(json.dumps(config))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        words = pre_tokenizer.pre_tokenize_str("a b 1 2 a") if pre_tokenizer else []
        consumes_spaces = any(
            " " in added_token["content"]
            or added_token["lstrip"]
            or added_token["rstrip"]
            for added_token in config["added_tokens"]
        )
        joined, left, right = self.encode_batch(["a b", "a", " b"])
        splits_on_spaces = {end for _, (_, end) in words} >= {1, 3, 5, 7}
        self.cuts_at_spaces = (
            splits_on_spaces and not consumes_spaces and joined == left + right
        )

    def encode_batch(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


class ByteLevelTokenizer(JsonTokenizer):
    """A plain byte-level BPE tokenizer whose `encode` tokenizes each distinct word only once."""

    # Printable ASCII bytes, and the lead bytes of UTF-8 ranges that contain no whitespace.
    _WORD_STARTS = [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
    _WORDS_PER_RUN = 64

    def __init__(self, config: dict) -> None:
        super().__init__(config)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._starts_word = np.zeros(256, bool)
        self._starts_word[self._WORD_STARTS] = self.cuts_at_spaces
        for added_token in config["added_tokens"]:
            self._token_bytes[added_token["id"]] = len(added_token["content"].encode())
            self._starts_word[added_token["content"].encode()[0]] = False

    @staticmethod
    def describes(config: dict) -> bool:
        """Return whether `config` is a byte-level BPE that preserves each word's exact bytes."""
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        unsupported_options = (
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "dropout",
        )
        return (
            config["normalizer"] is None
            and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
            and not pre_tokenizer["add_prefix_space"]
            and not any(map(model.get, unsupported_options))
            and model["vocab"].keys()
            >= set(tokenizers.pre_tokenizers.ByteLevel.alphabet())
        )

    def encode(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        batches = [self._words(texts[rows]) for rows in slice_texts_by_size(texts, MIB)]
        words = pc.dictionary_encode(
            pa.chunked_array([batch for _, batch in batches], pa.binary())
        )
        if not len(words):
            return super().encode(texts)
        encoded_words = self._encode_words(words.chunk(0).dictionary)
        word_indices = pa.chunked_array([chunk.indices for chunk in words.chunks])
        lengths, parts, start = [], [], 0
        for word_offsets, batch in batches:
            offsets, ids = from_lists(
                encoded_words.take(word_indices[start : start + len(batch)])
            )
            lengths.append(np.diff(offsets[word_offsets]))
            parts.append(ids)
            start += len(batch)
        return lengths_to_offsets(np.concatenate(lengths)), np.concatenate(parts)

    def _words(self, texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
        """Return per-text offsets and a flat array of words, each keeping its leading space."""
        offsets, data = from_binary(texts)
        is_boundary = self._safe_cuts(data)
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary)
        return starts.searchsorted(offsets), to_binary(starts, data)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in concatenated runs, then split the token ids per word by byte length."""
        offsets, data = from_binary(words)
        continues_run = self._safe_cuts(data)[offsets] & (
            np.diff(offsets, append=0) > 1
        )
        continues_run[:: self._WORDS_PER_RUN] = False
        _, ids = super().encode(
            to_binary(offsets[~continues_run], data).cast(pa.string())
        )
        downcast = ids.astype(np.min_scalar_type(len(self._token_bytes)))
        return to_lists(
            lengths_to_offsets(self._token_bytes[ids]).searchsorted(offsets), downcast
        )

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of length `len(data) + 1` that marks each space followed by a word."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & self._starts_word[data[1:]]
        return is_boundary


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of `filename` in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a tokenizer file (a few megabytes) so executors do not need access to its path."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


@lru_cache(maxsize=2)
def load_tokenizer(content: bytes) -> Tokenizer:
    """Like `parse_tokenizer`, but cached per worker to avoid reparsing for every small batch."""
    return parse_tokenizer(content)


def parse_tokenizer(content: bytes) -> Tokenizer:
    """Build a tokenizer from the contents of a `.json` or `.model` file."""
    if not content.lstrip(b" \r\n").startswith(b"{"):
        return PieceTokenizer(content)
    config = json.loads(content)
    tokenizer_cls = (
        ByteLevelTokenizer if ByteLevelTokenizer.describes(config) else JsonTokenizer
    )
    return tokenizer_cls(config)
