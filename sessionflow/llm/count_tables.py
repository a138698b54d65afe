"""Corpus-wide n-gram counts, as hash-partitioned tables that are joined back to the texts.

    exploded   (block, partition, n-gram, count)   counts within each block of texts
    counts     (partition, n-gram, count)          totals across all blocks
    joined     (block, partition, count)           exploded LEFT JOIN counts USING (n-gram)

One Spark row per n-gram would shuffle about 20 times the corpus size. Instead, each row holds all
n-grams for one block and partition as sorted, delta-encoded hashes. The joined rows preserve that
order, so they can omit the hashes. Each n-gram appears at most once per block regardless of its
frequency, which avoids hot keys. There are as many partitions as blocks, so a partition is about
as large as a block at any corpus size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sessionflow.llm.batches import Blocks, Columns, partition_round_robin, releasing
from sessionflow.llm.ragged import (
    pack_numbers,
    reduce_lists,
    run_offsets,
    unpack_numbers,
)


@dataclass(frozen=True)
class KeySpace:
    """Keys are the top `bits` of a 64-bit hash, and are split evenly into `partitions` ranges."""

    bits: int
    partitions: int

    @classmethod
    def sized_for(cls, *corpora: Blocks, spare_bits: int) -> KeySpace:
        """Choose a key width such that at most one n-gram in `2 ** spare_bits` has a collision."""
        total_bytes = sum(blocks.total_bytes for blocks in corpora)
        bits = min(63, max(total_bytes.bit_length(), 24) + spare_bits)
        return cls(bits, sum(blocks.count for blocks in corpora))

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 64 - self.bits).view(np.int64)

    def partition_of(self, keys: np.ndarray) -> np.ndarray:
        return ((keys >> 1) // ((1 << self.bits - 1) // self.partitions + 1)).astype(
            np.int32
        )


def count_block_ngrams(
    blocks: Blocks, key_space: KeySpace, hash_fn: Callable[[pa.Table], np.ndarray]
) -> DataFrame:
    """Count the n-gram hashes that `hash_fn` returns for each block."""

    @releasing
    def count_block(block: pa.Table) -> pa.Table:
        sorted_keys = np.sort(key_space.keys(hash_fn(block)))
        key_offsets = run_offsets(sorted_keys)
        keys = sorted_keys[key_offsets[:-1]]
        partitions = key_space.partition_of(keys)
        offsets = run_offsets(partitions)
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(offsets) - 1),
                "partition": partitions[offsets[:-1]],
                "keys": _pack_keys(offsets, keys),
                "counts": pack_numbers(offsets, np.diff(key_offsets)),
            }
        )

    schema = "block int, partition int, keys binary, counts binary"
    exploded = blocks.rows.groupBy("block").applyInArrow(count_block, schema)
    return partition_round_robin(exploded, "partition", key_space.partitions)


def build_count_table(
    exploded: DataFrame, key_space: KeySpace, min_count: int = 1
) -> DataFrame:
    """Sum counts by key into one row per partition, dropping keys with totals below `min_count`."""

    @releasing
    def sum_counts(block_counts: pa.Table) -> pa.Table:
        keys = _unpack_keys(block_counts["keys"])[1]
        counts = unpack_numbers(block_counts["counts"])[1]
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        key_offsets = run_offsets(keys)
        totals = reduce_lists(np.add, counts[order], key_offsets)
        is_frequent = totals >= min_count
        offsets = np.array([0, is_frequent.sum()])
        return pa.table(
            {
                "partition": block_counts["partition"][:1],
                "keys": _pack_keys(offsets, keys[key_offsets[:-1][is_frequent]]),
                "counts": pack_numbers(offsets, totals[is_frequent]),
            }
        )

    schema = "partition int, keys binary, counts binary"
    counts = exploded.groupBy("partition").applyInArrow(sum_counts, schema)
    return partition_round_robin(counts, "partition", key_space.partitions)


def join_counts(exploded: DataFrame, counts: DataFrame) -> DataFrame:
    """Look up each exploded key in `counts`, preserving order and using 0 for missing keys."""

    @releasing
    def lookup_counts(queries: pa.Table, count_table: pa.Table) -> pa.Table:
        offsets, keys = _unpack_keys(queries["keys"])
        table_keys = np.append(
            _unpack_keys(count_table["keys"])[1], np.iinfo(np.int64).max
        )
        totals = np.append(unpack_numbers(count_table["counts"])[1], 0)
        indices = table_keys.searchsorted(keys)
        packed = pack_numbers(
            offsets, np.where(table_keys[indices] == keys, totals[indices], 0)
        )
        return queries.select(["block", "partition"]).append_column("counts", packed)

    cogrouped = exploded.groupBy("partition").cogroup(counts.groupBy("partition"))
    return cogrouped.applyInArrow(
        lookup_counts, "block int, partition int, counts binary"
    )


def map_counted_blocks(
    blocks: Blocks,
    joined: DataFrame,
    map_fn: Callable[[pa.Table, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Call `map_fn` with each block and the counts of its distinct keys, in key order."""

    @releasing
    def map_block(block: pa.Table, counts: pa.Table) -> pa.Table:
        return pa.table(
            map_fn(block, unpack_numbers(counts.sort_by("partition")["counts"])[1])
        )

    counts_by_block = partition_round_robin(joined, "block", blocks.count).groupBy(
        "block"
    )
    return (
        blocks.rows.groupBy("block")
        .cogroup(counts_by_block)
        .applyInArrow(map_block, schema)
    )


def _pack_keys(offsets: np.ndarray, keys: np.ndarray) -> pa.Array:
    deltas = np.diff(keys, prepend=0)
    list_starts = offsets[offsets < len(keys)]
    deltas[list_starts] = keys[list_starts]
    return pack_numbers(offsets, deltas)


def _unpack_keys(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    offsets, deltas = unpack_numbers(column)
    prefix_sums = np.cumsum(np.append(0, deltas))
    return offsets, prefix_sums[1:] - np.repeat(
        prefix_sums[offsets[:-1]], np.diff(offsets)
    )
