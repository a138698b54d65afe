"""Exact Jaccard self-join over word shingles using a token-group matrix (Li et al., 2021).

Identical sets are deduplicated into one node, and similar nodes are partitioned into groups that
store their token union. The matrix is stored as sparse (token, group) rows, so a group is only
paired with groups that share a probe token. The token unions give an upper bound on each member's
overlap, and only groups that pass this filter are compared member by member.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.graph.components import connected_components
from sessionflow.llm.batches import Columns, release_memory
from sessionflow.llm.corpus import row_key, unique_column_name, without
from sessionflow.llm.shingles import JaccardRule, shingle_sets
from sessionflow.llm.token_groups import (
    Group,
    form_groups,
    linked_members,
    paired_groups,
)
from sessionflow.operators.joins import skew_join
from sessionflow.runtime import Scratch, materialize

_LINKS_PER_BATCH = 100_000


def similarity_components(
    documents: DataFrame, rule: JaccardRule = JaccardRule()
) -> DataFrame:
    """Assign each document to a connected component of the similarity graph.

    Returns one row per input row with `doc_id`, `n_shingles` and `component_id`, the smallest id
    in the component. Duplicate rows are treated as ordinary copies, and different sets with the
    same smallest id count as connected. A row with a null id takes the component of a copy that
    has an id, or null if there is none. Empty and null texts form singleton components. Empty
    input returns an empty DataFrame.
    """
    with Scratch(documents.sparkSession, "jaccard") as scratch:
        sets = scratch.save(shingle_sets(documents, rule))
        members = scratch.save(_distinct_sets(sets))
        components = _relabel(members, _find_components(members, rule, scratch))
        result = _assign_row_labels(sets, components.select("digest", "label"))
        return materialize(
            result.withColumnRenamed("label", "component_id"), "components"
        )


def similar_pairs(
    documents: DataFrame, rule: JaccardRule = JaccardRule()
) -> tuple[DataFrame, DataFrame]:
    """Return the similarity edges between distinct shingle sets, and each document's membership.

    Edges connect set representatives and have `doc_id`, a smaller `other_id` and `similarity`.
    Membership has `doc_id`, `n_shingles` and `representative_id`, the smallest id with an identical
    set. The edge count is quadratic in the size of a near-duplicate cluster, so prefer
    `similarity_components` when only the clusters are needed.
    """

    def find_all_edges(query: Group, target: Group) -> Columns:
        rows, columns, similarity = linked_members(query, target, rule)
        edges = np.stack([query.nodes[rows], target.nodes[columns]])
        return {
            "doc_id": edges.max(axis=0),
            "other_id": edges.min(axis=0),
            "similarity": similarity,
        }

    with Scratch(documents.sparkSession, "jaccard") as scratch:
        sets = scratch.save(shingle_sets(documents, rule))
        members = scratch.save(_distinct_sets(sets))
        groups = form_groups(members, rule, scratch)
        schema = "doc_id long, other_id long, similarity double"
        edges = _compare_group_pairs(
            groups, _pairs_across_labels(groups, scratch), find_all_edges, schema
        )
        membership = _assign_row_labels(sets, members.select("digest", "label"))
        return (
            materialize(
                edges.filter(F.col("doc_id") > F.col("other_id")).distinct(), "links"
            ),
            materialize(
                membership.withColumnRenamed("label", "representative_id"), "membership"
            ),
        )


def drop_near_duplicates(
    documents: DataFrame, rule: JaccardRule = JaccardRule()
) -> DataFrame:
    """Deduplicate by keeping the row with the smallest id in each component, nulls last.

    Different texts that share an id are evaluated separately, with a hash of the text as the
    tiebreaker. Rows with the same id and text count as one. Texts with no words are kept. Empty
    input returns an empty DataFrame.
    """
    id_counts = documents.groupBy(F.col("doc_id").cast("long").alias("doc_id")).count()
    if id_counts.filter((F.col("count") > 1) | F.col("doc_id").isNull()).isEmpty():
        return _deduplicate_by_component(documents, "doc_id", rule)
    key_col = unique_column_name(documents, "row_key")
    rank_col = unique_column_name(documents, "rank")
    ranked = (
        documents.withColumn(key_col, row_key())
        .dropDuplicates([key_col])
        .orderBy(F.asc_nulls_last("doc_id"), key_col)
        .withColumn(rank_col, F.monotonically_increasing_id())
    )
    # Materialize the ranks so they stay stable across jobs and task retries.
    return _deduplicate_by_component(
        materialize(ranked, "ranked"), rank_col, rule
    ).drop(key_col, rank_col)


def _deduplicate_by_component(
    documents: DataFrame, unique_id_col: str, rule: JaccardRule
) -> DataFrame:
    texts = documents.select(F.col(unique_id_col).alias("doc_id"), "text")
    duplicates = similarity_components(texts, rule).filter(
        F.col("doc_id") > F.col("component_id")
    )
    return without(
        documents,
        duplicates.select(F.col("doc_id").alias("row_key")),
        F.col(unique_id_col),
    )


def _distinct_sets(sets: DataFrame) -> DataFrame:
    """Return one `node` per distinct set that could have a match, labelled with its own id."""
    non_empty_shared = F.when(F.size("shared") > 0, F.col("shared"))
    return (
        sets.filter(F.col("digest").isNotNull())
        .groupBy("digest", "n_shingles", "n_probes", "n_anchors")
        .agg(
            F.min("doc_id").alias("node"),
            F.first(non_empty_shared, ignorenulls=True).alias("shared"),
        )
        .filter(F.col("node").isNotNull())
        .withColumn("label", F.col("node"))
    )


def _find_components(
    members: DataFrame, rule: JaccardRule, scratch: Scratch
) -> DataFrame:
    """Find connected components without comparing every pair of groups in a large cluster.

    The first pass compares each group with one group per probe token, which takes linear work and
    connects most clusters. A token is then resolved if it has only two groups, or if all members
    of its groups are connected. The second pass regroups the members of the unresolved groups by
    component and compares every remaining pair of groups from different components.
    """

    def find_spanning_edges(query: Group, target: Group) -> Columns:
        rows, columns, _ = linked_members(query, target, rule)
        return _spanning_stars(query.labels[rows], target.labels[columns])

    schema = "node long, component long"
    groups = form_groups(members, rule, scratch)
    matrix = scratch.save(_shared_probes(groups))
    initial_pairs = matrix.filter(F.col("group_id") != F.col("first_id")).select(
        "group_id", "first_id"
    )
    components = connected_components(
        _compare_group_pairs(groups, initial_pairs, find_spanning_edges, schema)
    )

    unresolved = scratch.save(_find_unresolved_nodes(groups, matrix, components))
    if unresolved.isEmpty():
        return components
    groups = form_groups(members.drop("label").join(unresolved, "node"), rule, scratch)
    remaining_pairs = _pairs_across_labels(groups, scratch)
    new_edges = scratch.save(
        _compare_group_pairs(groups, remaining_pairs, find_spanning_edges, schema)
    )
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.union(new_edges))
    )


def _shared_probes(groups: DataFrame, *columns: str) -> DataFrame:
    """Return token-group rows for tokens that are probes in several groups and an anchor in any."""
    entry = F.inline(F.arrays_zip("probes", "anchored")).alias("token", "anchor")
    matrix = groups.select(entry, "group_id", *columns)
    first_anchor_group = F.min(F.when(F.col("anchor"), F.col("group_id")))
    token_stats = matrix.groupBy("token").agg(
        first_anchor_group.alias("first_id"), F.count("*").alias("n_groups")
    )
    return skew_join(
        matrix, token_stats.dropna().filter(F.col("n_groups") > 1), "token"
    )


def _find_unresolved_nodes(
    groups: DataFrame, matrix: DataFrame, components: DataFrame
) -> DataFrame:
    nodes = _relabel(
        groups.select("group_id", F.explode("nodes").alias("node")), components
    )
    label_ranges = nodes.groupBy("group_id").agg(
        F.min("label").alias("low"), F.max("label").alias("high")
    )
    frequent_probes = matrix.filter(F.col("n_groups") > 2).select("token", "group_id")
    unresolved_tokens = (
        frequent_probes.join(label_ranges, "group_id")
        .groupBy("token")
        .agg((F.min("low") < F.max("high")).alias("mixed"))
        .filter("mixed")
    )
    unresolved_groups = skew_join(
        frequent_probes, unresolved_tokens, "token", "left_semi"
    )
    return (
        nodes.join(unresolved_groups, "group_id", "left_semi")
        .select("node", "label")
        .distinct()
    )


def _pairs_across_labels(groups: DataFrame, scratch: Scratch) -> DataFrame:
    """Return candidate pairs of groups sharing a probe token that is an anchor in at least one.

    Pairs whose members all have the same label are skipped. Groups with a token's most frequent
    label never appear on both sides of the join, so a large cluster that is already connected
    adds no extra work.
    """
    group_label = F.when(
        F.array_min("labels") == F.array_max("labels"), F.array_min("labels")
    )
    matrix = scratch.save(
        _shared_probes(groups.withColumn("label", group_label), "label")
    )
    most_frequent_labels = (
        matrix.filter(F.col("label").isNotNull())
        .groupBy("token", "label")
        .count()
        .groupBy("token")
        .agg(F.max(F.struct("count", "label"))["label"].alias("usual"))
    )
    target_anchor_flags = F.when(F.col("anchor"), F.lit([True, False])).otherwise(
        F.lit([True])
    )
    queries = (
        skew_join(matrix, most_frequent_labels, "token", "left")
        .filter(F.coalesce(F.col("label") != F.col("usual"), F.lit(True)))
        .select("token", F.explode(target_anchor_flags), "group_id", "label")
        .toDF("token", "anchor", "query_id", "query_label")
    )
    return (
        queries.join(matrix, ["token", "anchor"])
        .filter(F.col("query_id") != F.col("group_id"))
        .filter(F.coalesce(F.col("query_label") != F.col("label"), F.lit(True)))
        .select(F.greatest("query_id", "group_id"), F.least("query_id", "group_id"))
    )


def _compare_group_pairs(
    groups: DataFrame,
    pairs: DataFrame,
    compare: Callable[[Group, Group], Columns],
    schema: str,
) -> DataFrame:
    """Apply `compare` to each pair of groups in `pairs`, and to each group paired with itself."""

    def compare_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for batch in batches:
            for query, target in zip(batch["query"], batch["target"], strict=True):
                buffer.append(
                    pa.record_batch(compare(Group.read(query), Group.read(target)))
                )
                buffer_size += buffer[-1].num_rows + 16
                if buffer_size > _LINKS_PER_BATCH:
                    yield pa.concat_batches(buffer)
                    buffer, buffer_size = [], 0
        if buffer:
            yield pa.concat_batches(buffer)
        release_memory()

    distinct_pairs = pairs.toDF("query_id", "target_id").distinct()
    return paired_groups(groups, distinct_pairs).mapInArrow(compare_batches, schema)


def _spanning_stars(src: np.ndarray, dst: np.ndarray) -> Columns:
    """Reduce an edge list to one edge from each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    neighbors = np.roll(endpoints, len(src))
    roots = np.arange(len(nodes))
    while (roots[endpoints] != roots[neighbors]).any():
        np.minimum.at(roots, endpoints, roots[neighbors])
        roots = roots[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return {"node": nodes[non_roots], "component": nodes[roots[non_roots]]}


def _relabel(nodes: DataFrame, components: DataFrame) -> DataFrame:
    labelled = nodes.join(components, "node", "left")
    return labelled.withColumn("label", F.coalesce("component", "node")).drop(
        "component"
    )


def _assign_row_labels(sets: DataFrame, digest_labels: DataFrame) -> DataFrame:
    """Look up each row's label by digest. Most rows have a null digest and skip the join."""
    rows = sets.select("doc_id", "n_shingles", "digest")
    singletons = rows.filter(F.col("digest").isNull()).withColumn(
        "label", F.col("doc_id")
    )
    joined = rows.filter(F.col("digest").isNotNull()).join(
        digest_labels, "digest", "left"
    )
    return singletons.unionByName(joined).drop("digest")
