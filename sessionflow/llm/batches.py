"""Apply Arrow functions to corpus text in size-bounded batches."""

from __future__ import annotations

import inspect
import math
import threading
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import wraps
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.corpus import MIB, ensure_min_partitions, select_clean_texts
from sessionflow.llm.ragged import lengths_to_offsets, run_offsets
from sessionflow.operators.copies import count_duplicates, expand_duplicates
from sessionflow.runtime import ship_package, get_shuffle_partitions

BATCH_BYTES = 4 * MIB
_RELEASE_DELAY_SECONDS = 1.0

Columns = dict[str, pa.Array | np.ndarray]
Result = TypeVar("Result")


def release_memory() -> None:
    """Release unused memory to the OS, now and again after the task's last buffers are freed.

    Spark keeps more Python workers than run concurrently, and idle ones would otherwise stay at
    peak memory usage. Arrow is switched to NumPy's allocator so each reuses what the other frees.
    """
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())
    timer = threading.Timer(
        _RELEASE_DELAY_SECONDS, pa.system_memory_pool().release_unused
    )
    timer.daemon = True
    timer.start()


def releasing(function: Callable[..., Result]) -> Callable[..., Result]:
    """Release memory before and after each call to a function that allocates large arrays."""

    @wraps(function)
    def wrapper(*args: object) -> Result:
        release_memory()
        result = function(*args)
        release_memory()
        return result

    # Spark checks a grouped-map function's parameter count without following `__wrapped__`.
    wrapper.__signature__ = inspect.signature(function)
    return wrapper


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices of similar size, each within `max_size` excluding its last item."""
    offsets = lengths_to_offsets(sizes)
    total = int(offsets[-1]) + 1
    target_size = math.ceil(total / math.ceil(total / max_size))
    for start, stop in pairwise(run_offsets(offsets[:-1] // target_size).tolist()):
        yield slice(start, stop)


def slice_texts_by_size(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), batch_bytes)


def map_texts(
    texts: DataFrame,
    map_fn: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `map_fn` to batches of about `batch_bytes` of `text`, regardless of row count."""

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in batches:
            for batch_slice in slice_texts_by_size(batch["text"], batch_bytes):
                yield pa.record_batch(map_fn(batch[batch_slice]))
            release_memory()

    ship_package(texts.sparkSession)
    return ensure_min_partitions(texts).mapInArrow(map_partition, schema)


@dataclass(frozen=True)
class Blocks:
    """A corpus split into `count` similarly sized blocks, with columns `block`, `doc_id`, `text`.

    Block assignment is a deterministic hash of id and text. A task retried after executor loss
    therefore sees the same block, and neither a hot source nor duplicate texts cause skew. If one
    id (including null) repeats enough to fill a block, identical rows are counted map-side and
    salted to spread them across blocks.
    """

    rows: DataFrame
    count: int
    total_bytes: int

    @classmethod
    def of(
        cls, documents: DataFrame, block_bytes: int, min_bytes: int = MIB // 4
    ) -> Blocks:
        """Split into blocks of `block_bytes`, or as small as `min_bytes` to use more cores."""
        ship_package(documents.sparkSession)
        texts = select_clean_texts(documents)
        size = F.octet_length("text").cast("long") + 16
        id_sizes = texts.groupBy("doc_id").agg(
            F.sum(size).alias("all"), F.max(size).alias("one")
        )
        total_bytes, max_duplicate_bytes = id_sizes.agg(
            F.sum("all"), F.max(F.col("all") - F.col("one"))
        ).first()
        total_bytes = total_bytes or 1
        cores = documents.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(
            math.ceil(total_bytes / block_bytes), min(cores, total_bytes // min_bytes)
        )
        if max_duplicate_bytes and max_duplicate_bytes > block_bytes:
            texts = expand_duplicates(
                count_duplicates(texts), F.ceil(block_bytes / size)
            )
        block = (
            F.pmod(F.xxhash64(*texts.columns), F.lit(num_blocks))
            .cast("int")
            .alias("block")
        )
        return cls(
            partition_round_robin(
                texts.select("doc_id", "text", block), "block", num_blocks
            ),
            num_blocks,
            total_bytes,
        )


def partition_round_robin(df: DataFrame, id_col: str, num_ids: int) -> DataFrame:
    """Partition round-robin by `id_col`, with values in [0, `num_ids`); hashing would be uneven."""
    spark = df.sparkSession
    max_partitions = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return df.repartitionById(min(num_ids, max_partitions), id_col)
