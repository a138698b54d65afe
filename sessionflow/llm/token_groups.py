"""Groups of similar shingle sets, each stored as its token union and one bitmap per member."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sessionflow.llm.batches import BATCH_BYTES, release_memory
from sessionflow.llm.ragged import from_lists
from sessionflow.llm.shingles import JaccardRule
from sessionflow.runtime import Scratch

_LONGS = pa.list_(pa.int64())
_GROUP_SCHEMA = pa.schema(
    {
        "nodes": _LONGS,
        "labels": _LONGS,
        "sizes": _LONGS,
        "tokens": _LONGS,
        "bits": pa.binary(),
        "probes": _LONGS,
        "anchored": pa.list_(pa.bool_()),
    }
)


class _Member(NamedTuple):
    signature: int
    node: int
    label: int
    n_shingles: int
    n_probes: int
    n_anchors: int
    shared: np.ndarray


@dataclass(frozen=True)
class Group:
    """A group of shingle sets, stored as bitmaps over the sorted `tokens` array.

    Members with the same label are already known to be in the same connected component.
    """

    nodes: np.ndarray
    labels: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    bits: np.ndarray

    @classmethod
    def read(cls, row: pa.StructScalar) -> Group:
        arrays = [
            row[name].values.to_numpy()
            for name in ("nodes", "labels", "sizes", "tokens")
        ]
        bits = np.frombuffer(row["bits"].as_buffer(), np.uint8)
        return cls(*arrays, bits.reshape(len(arrays[0]), -1))

    def holds(self, token_indices: np.ndarray) -> np.ndarray:
        """Return a 0/1 membership matrix with a row per member and a column per token index."""
        return np.unpackbits(self.bits, axis=1)[:, token_indices]


def form_groups(members: DataFrame, rule: JaccardRule, scratch: Scratch) -> DataFrame:
    """Group shingle sets by MinHash signature (their smallest shared shingle hash).

    The sets are range-partitioned and sorted. A new group starts when the signature changes or the
    membership matrix would exceed `rule.group_cells`, so a skewed signature is split into many
    bounded groups. `probes` is the union of the members' probe tokens, and `anchored` flags those
    that are also anchors.
    """
    keys = ["signature", "label", "node"]
    keyed_df = members.withColumn("signature", F.array_min("shared")).select(
        *_Member._fields
    )
    sorted_df = keyed_df.repartitionByRange(*keys).sortWithinPartitions(*keys)

    def build_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for group in _split_into_groups(_read_members(batches), rule.group_cells):
            rows.append(_group_row(group))
            buffered_bytes += rows[-1]["tokens"].nbytes + len(rows[-1]["bits"]) + 256
            if buffered_bytes > BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _GROUP_SCHEMA)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _GROUP_SCHEMA)
        release_memory()

    groups = sorted_df.mapInArrow(build_groups, from_arrow_schema(_GROUP_SCHEMA))
    return scratch.save(groups.withColumn("group_id", F.monotonically_increasing_id()))


def paired_groups(groups: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join id pairs to their `query` and `target` groups, and self-pair each multi-label group."""
    payload = F.struct("nodes", "labels", "sizes", "tokens", "bits")
    for side in ("query", "target"):
        lookup_df = groups.select(
            F.col("group_id").alias(f"{side}_id"), payload.alias(side)
        )
        pairs = pairs.join(lookup_df, f"{side}_id")
    self_pairs = groups.where(F.array_min("labels") < F.array_max("labels")).select(
        payload, payload
    )
    return pairs.select("query", "target").union(self_pairs)


def linked_members(
    query: Group, target: Group, rule: JaccardRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, target indices and Jaccard similarities of matching members.

    A query set's overlap with the token union of `target` is an upper bound on its overlap with
    any one member. Only query sets that pass this filter are compared with individual members.
    """
    _, query_idx, target_idx = np.intersect1d(
        query.tokens, target.tokens, True, return_indices=True
    )
    query_matrix = query.holds(query_idx)
    max_overlap = query_matrix.sum(axis=1, dtype=np.int64)
    min_union = query.sizes + np.maximum(target.sizes.min() - max_overlap, 0)
    candidates = np.flatnonzero(max_overlap >= rule.least_overlap(min_union))
    if not len(candidates):
        return candidates, candidates, np.empty(0)
    dtype = (
        np.float32 if len(query_idx) < 1 << 24 else np.float64
    )  # Keep overlap counts exact.
    products = (
        query_matrix[candidates].astype(dtype)
        @ target.holds(target_idx).astype(dtype).T
    )
    overlap = products.astype(np.int64)
    union = query.sizes[candidates, None] + target.sizes - overlap
    rows, columns = np.nonzero(overlap >= rule.least_overlap(union))
    return candidates[rows], columns, overlap[rows, columns] / union[rows, columns]


def _read_members(batches: Iterable[pa.RecordBatch]) -> Iterator[_Member]:
    for batch in batches:
        offsets, shared = from_lists(batch["shared"])
        scalars = (batch[name].to_pylist() for name in _Member._fields[:-1])
        yield from map(_Member, *scalars, np.split(shared, offsets[1:-1]))


def _split_into_groups(
    members: Iterable[_Member], max_cells: int
) -> Iterator[list[_Member]]:
    """Split sorted members into size-bounded groups that share a signature.

    Each member counts as at least 64 tokens, which also bounds the number of member pairs.
    """
    group, group_tokens = [], 0
    for member in members:
        member_tokens = max(len(member.shared), 64)
        exceeds_limit = (len(group) + 1) * (group_tokens + member_tokens) > max_cells
        if group and (exceeds_limit or member.signature != group[0].signature):
            yield group
            group, group_tokens = [], 0
        group.append(member)
        group_tokens += member_tokens
    if group:
        yield group


def _group_row(group: list[_Member]) -> dict:
    sets = [member.shared for member in group]
    tokens, columns = np.unique(np.concatenate(sets), return_inverse=True)
    matrix = np.zeros((len(group), len(tokens)), bool)
    matrix[
        np.repeat(np.arange(len(sets)), [len(shared) for shared in sets]), columns
    ] = True
    probes = np.unique(
        np.concatenate([member.shared[: member.n_probes] for member in group])
    )
    anchors = np.concatenate([member.shared[: member.n_anchors] for member in group])
    return {
        "nodes": [member.node for member in group],
        "labels": [member.label for member in group],
        "sizes": [member.n_shingles for member in group],
        "tokens": tokens,
        "bits": np.packbits(matrix, axis=1).tobytes(),
        "probes": probes,
        "anchored": np.isin(probes, anchors),
    }
