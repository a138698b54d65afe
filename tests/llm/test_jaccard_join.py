import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sessionflow.llm import jaccard_join, plans, plans_sql
from sessionflow.llm.jaccard_join import (
    drop_near_duplicates,
    similar_pairs,
    similarity_components,
)
from sessionflow.llm.shingles import JaccardRule
from sessionflow.llm.token_groups import Group, linked_members
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    sort_rows,
    create_corpus_df,
    edited,
    enumerate_texts,
    generate_words,
    stored,
)
from tests.support import assert_same_rows, run_sql
from tests.test_graph import reference_connected_components


def shingles(text, size):
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    starts = range(max(len(words) - size + 1, bool(words)))
    return frozenset(tuple(words[start : start + size]) for start in starts)


def brute_force_similar_pairs(shingle_sets, rule):
    for (low_id, a), (high_id, b) in combinations(sorted(shingle_sets.items()), 2):
        if a and (similarity := Fraction(len(a & b), len(a | b))) >= Fraction(
            str(rule.threshold)
        ):
            yield high_id, low_id, float(similarity)


def brute_force_deduplicate(rows, rule):
    shingle_sets = {doc_id: shingles(text, rule.shingle_words) for doc_id, text in rows}
    component_ids = reference_connected_components(
        [pair[:2] for pair in brute_force_similar_pairs(shingle_sets, rule)]
    )
    return sort_rows(
        (doc_id, len(shingle_sets[doc_id]), component_ids.get(doc_id, doc_id))
        for doc_id, _ in rows
    )


def make_near_duplicate_texts():
    """Build near-duplicates around the threshold, a transitive chain and texts sharing a passage."""
    base_words = generate_words("base", 120)
    shared_passage = generate_words("passage", 60)
    long_doc = generate_words("long", 30_000)
    texts = [edited(base_words, seed % 5, seed) for seed in range(40)]
    texts += [
        generate_words("chain", 400)[start : start + 100] for start in range(0, 120, 6)
    ]
    texts += [shared_passage + generate_words(seed, seed) for seed in range(25)]
    texts += [
        long_doc,
        edited(long_doc, 50, 1),
        *(generate_words(seed, 50) for seed in range(100, 120)),
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "école École", "ÉCOLE ÉCOLE"]
    random.Random(0).shuffle(texts)
    rows = enumerate_texts(texts, first=-7)
    return rows + rows[:9]


@pytest.mark.parametrize(
    "rule",
    [JaccardRule(), JaccardRule(4, 0.85, block_bytes=30_000, group_cells=1_000)],
    ids=["defaults", "small blocks and groups"],
)
def test_components_match_brute_force(spark, rule):
    rows = make_near_duplicate_texts()
    assert sort_rows(
        similarity_components(create_corpus_df(spark, rows), rule)
    ) == brute_force_deduplicate(rows, rule)


def test_finds_similar_pairs_when_every_token_is_in_many_dissimilar_groups(spark):
    rng = random.Random(1)
    rule = JaccardRule(1, 0.7, group_cells=1)
    rows = enumerate_texts(
        [f"t{n}" for n in rng.sample(range(18), rng.randint(5, 9))] for _ in range(150)
    )
    expected = brute_force_deduplicate(rows, rule)
    assert 20 < len({component_id for *_, component_id in expected}) < 140
    assert (
        sort_rows(similarity_components(create_corpus_df(spark, rows), rule))
        == expected
    )


def test_similar_pairs_and_membership_match_brute_force(spark):
    words = [f"t{n}" for n in range(23)]
    boundary_rows = enumerate_texts([words, words[:20], words[4:]], first=500)
    rows = make_near_duplicate_texts() + boundary_rows
    rule = JaccardRule(4, 0.85, group_cells=3_000)
    shingle_sets = {doc_id: shingles(text, 4) for doc_id, text in rows}
    canonical_ids = {
        tokens: doc_id
        for doc_id, tokens in sorted(shingle_sets.items(), reverse=True)
        if tokens
    }
    pairs_df, membership_df = similar_pairs(create_corpus_df(spark, rows), rule)
    assert sort_rows(pairs_df) == sort_rows(
        brute_force_similar_pairs(
            {i: shingle_sets[i] for i in canonical_ids.values()}, rule
        )
    )
    assert sort_rows(pairs_df.filter("doc_id >= 500")) == [(501, 500, 0.85)]
    assert sort_rows(membership_df) == sort_rows(
        (i, len(shingle_sets[i]), canonical_ids.get(shingle_sets[i], i))
        for i, _ in rows
    )


def test_group_is_pruned_by_token_union_without_reading_its_bitmap():
    def make_group(tokens, bits):
        return Group(
            np.array([1]), np.array([1]), np.array([8]), np.array(tokens), bits
        )

    query_group = make_group(range(8), np.array([[255]], np.uint8))
    group_without_bits = make_group(range(2, 10), bits=None)
    assert len(linked_members(query_group, group_without_bits, JaccardRule())[0]) == 0


@pytest.fixture
def paired(monkeypatch):
    """Record the number of groups and cross-group pairs in each call to `paired_groups`."""
    counts = []
    original_paired_groups = jaccard_join.paired_groups

    def spy_paired_groups(groups_df, pairs_df):
        counts.append((groups_df.count(), pairs_df.count()))
        return original_paired_groups(groups_df, pairs_df)

    monkeypatch.setattr(jaccard_join, "paired_groups", spy_paired_groups)
    return counts


def make_templated_docs(spark, suffix_repeats):
    """Build 6,000 texts with a shared 60-word prefix and varying suffix; a third are duplicates."""
    suffix = F.repeat(
        F.concat(F.lit(" own"), F.col("id") % 4_000, F.lit(" and then")), suffix_repeats
    )
    text = F.concat(F.lit(" ".join(generate_words("template", 60))), suffix)
    return spark.range(6_000).select(F.col("id").alias("doc_id"), text.alias("text"))


def test_large_component_is_connected_without_comparing_all_group_pairs(spark, paired):
    components_df = similarity_components(
        make_templated_docs(spark, 1), JaccardRule(group_cells=64 * 20 * 20)
    )
    assert sort_rows(components_df.groupBy("component_id").count()) == [(0, 6_000)]
    ((num_groups, num_pairs),) = paired
    assert num_pairs < num_groups >= 200


def test_shared_passage_just_below_threshold_yields_no_candidate_pairs(spark, paired):
    rule = JaccardRule(threshold=0.85, group_cells=64 * 20 * 20)
    components_df = similarity_components(make_templated_docs(spark, 2), rule)
    assert components_df.filter("component_id = doc_id % 4000").count() == 6_000
    ((num_groups, num_pairs),) = paired
    assert num_groups >= 200 and num_pairs == 0


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    base_words = generate_words("base", 200)
    rows = enumerate_texts(
        [base_words, edited(base_words, 1, 0), base_words, "other text", None, ""],
        first=1,
    )
    documents_df = create_corpus_df(
        spark, [*rows, rows[0], rows[3], (None, "no id"), (None, "no id")]
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sort_rows(deduplicated_df.select("doc_id")) == [
        (1,),
        (4,),
        (5,),
        (6,),
        (None,),
    ]


def test_rows_with_null_or_duplicate_ids_are_deduplicated_by_text(spark):
    doc_a, doc_b, doc_c = (generate_words(seed, 200) for seed in range(3))
    texts = [
        doc_a,
        doc_b,
        doc_c,
        *(edited(words, 1, 0) for words in (doc_a, doc_b, doc_c)),
    ]
    doc_a, doc_b, doc_c, near_dup_a, near_dup_b, near_dup_c = map(" ".join, texts)
    retained_rows = [(1, doc_a), (1, doc_b), (2, "a text of its own"), (None, "")]
    duplicate_rows = [(2, doc_a), (None, near_dup_a), (3, near_dup_b)]
    tied_rows = [(None, doc_c), (None, near_dup_c)]
    deduplicated_df = drop_near_duplicates(
        create_corpus_df(spark, retained_rows + duplicate_rows + tied_rows)
    ).select("doc_id", "text")
    assert sort_rows(deduplicated_df) in [
        sort_rows([*retained_rows, tied_row]) for tied_row in tied_rows
    ]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        (
            [(None, "a"), (3, "A"), (None, "b")],
            [(3, 1, 3), (None, 1, 3), (None, 1, None)],
        ),
    ],
)
def test_handles_empty_input_and_null_ids(spark, rows, expected):
    assert sort_rows(similarity_components(create_corpus_df(spark, rows))) == expected


def test_plan_matches_brute_force(spark, small_data):
    expected = brute_force_deduplicate(
        stored(small_data, "documents", "doc_id", "text"), JaccardRule(4, 0.85)
    )
    assert sort_rows(plans.jaccard_components(spark, small_data)) == expected


def test_plan_matches_reference_sql(spark, medium_data):
    components_df = plans.jaccard_components(spark, medium_data)
    assert_same_rows(components_df, run_sql(medium_data, plans_sql.JACCARD_COMPONENTS))
