import random
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest

from sessionflow.llm import plans
from sessionflow.llm.packing import (
    Capacity,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from sessionflow.llm.tokenizing import tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_rows,
    create_corpus_df,
    enumerate_texts,
    generate_words,
    stored,
)
from tests.llm.test_tokens import library

TOKENIZER = "byte_bpe_50k.json"
ROWS = [
    *enumerate_texts(
        [
            *EDGE_CASE_TEXTS,
            *(" a" * n for n in (62, 63, 64, 127, 128)),
            generate_words("long", 20_000),
        ]
    ),
    *enumerate_texts(
        (generate_words(seed, seed % 30) for seed in range(200)), first=100
    ),
    *[(None, "a row without an id"), (100, "an id used twice"), (3, "one")],
]


def expected_pieces(rows, max_length):
    for doc_id, text in rows:
        token_ids = np.array([*library(TOKENIZER)(text or ""), 2], "<u4")
        boundaries = [
            0,
            *range(
                (len(token_ids) - 1) % max_length + 1, len(token_ids) + 1, max_length
            ),
        ]
        for piece_index, (start, end) in enumerate(pairwise(boundaries)):
            yield doc_id, piece_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def get_validated_sequence_lengths(pieces):
    """Assert that each sequence's pieces are contiguous and return their lengths per sequence."""
    lengths_by_sequence = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(lengths_by_sequence[piece.sequence_id])
        lengths_by_sequence[piece.sequence_id].append(piece.length)
    return list(lengths_by_sequence.values())


def reference_best_fit(lengths, capacity):
    def compute_cost(packed_lengths, length):
        demand = np.array([length, 1, length**2]) / capacity.limits
        load = (
            np.array(
                [
                    sum(packed_lengths),
                    len(packed_lengths),
                    sum(n**2 for n in packed_lengths),
                ]
            )
            / capacity.limits
        )
        if (load + demand > 1 + 1e-12).any():
            return np.inf
        terms = (
            (1 - load - demand) ** 2 if capacity.choice == "norm" else -load * demand
        )
        return round(np.dot(capacity.weights, terms), 12)

    sequences = []
    for length in sorted(lengths, reverse=True):
        costs = [compute_cost(packed_lengths, length) for packed_lengths in sequences]
        if min(costs, default=np.inf) < np.inf:
            sequences[np.argmin(costs)].append(length)
        else:
            sequences.append([length])
    return sequences


@pytest.mark.parametrize("choice", ["norm", "dot"])
def test_best_fit_packing_matches_brute_force(choice):
    capacity = Capacity(100, 4, 3_700, choice, weights=(1, 0.53, 0.29))
    rng = random.Random(0)
    lengths = np.array([rng.randint(1, 60) for _ in range(200)])
    sequence_ids, _ = pack_best_fit(lengths, capacity)
    actual = [
        sorted(lengths[sequence_ids == n], reverse=True)
        for n in range(sequence_ids.max() + 1)
    ]
    assert actual == reference_best_fit(lengths, capacity)


@pytest.mark.parametrize(
    "capacity", [Capacity(64), Capacity(64, 3, 40**2, "dot", (1, 1, 1))]
)
def test_packs_every_token_once_within_capacity_limits(spark, capacity):
    packed_df = pack_documents(
        create_corpus_df(spark, ROWS), tokenizer_path(TOKENIZER), 2, capacity, 40_000
    )
    pieces = packed_df.collect()
    assert sort_rows(piece[:5] for piece in pieces) == sort_rows(
        expected_pieces(ROWS, capacity.longest_piece)
    )
    for lengths in get_validated_sequence_lengths(pieces):
        assert all(
            [sum(lengths), len(lengths), sum(n**2 for n in lengths)] <= capacity.limits
        )


def test_assembled_sequences_match_pieces_regardless_of_input_order(spark):
    forward_df, reversed_df = (
        pack_documents(
            create_corpus_df(spark, rows), tokenizer_path(TOKENIZER), 2, Capacity(64)
        )
        for rows in (ROWS, ROWS[::-1])
    )
    actual = []
    for sequence in assemble_sequences(forward_df).collect():
        bounds = pairwise(accumulate(sequence.lengths, initial=0))
        for doc_id, (start, end) in zip(sequence.doc_ids, bounds, strict=True):
            actual.append(
                (sequence.sequence_id, start, doc_id, sequence.ids[4 * start : 4 * end])
            )
    assert sort_rows(actual) == sort_rows(
        reversed_df.select("sequence_id", "offset", "doc_id", "ids")
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            create_corpus_df(spark, []), tokenizer_path(TOKENIZER), 2
        ).count()
        == 0
    )


def test_plan_uses_no_more_sequences_than_token_only_best_fit(spark, small_data):
    expected = list(
        expected_pieces(stored(small_data, "documents", "doc_id", "text"), 1024)
    )
    pieces = plans.sequence_packing(spark, small_data).collect()
    assert sort_rows(piece[:5] for piece in pieces) == sort_rows(
        (*p[:4], zlib.crc32(p[4])) for p in expected
    )
    baseline_sequences = reference_best_fit(
        [piece.length for piece in pieces], Capacity(weights=(1, 0, 0))
    )
    assert max(map(sum, get_validated_sequence_lengths(pieces))) == 1024
    assert len(get_validated_sequence_lengths(pieces)) <= len(baseline_sequences)
