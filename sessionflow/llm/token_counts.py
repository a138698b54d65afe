"""Per-document token counts. The Arrow UDF returns only counts, never token ids."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.batches import Columns, map_texts
from sessionflow.llm.corpus import select_clean_texts
from sessionflow.llm.tokenizing import CHUNK_CHARS, load_tokenizer, broadcast_tokenizer


def count_tokens(
    documents: DataFrame, tokenizer_file: str, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each input row.

    Counts match the tokenizer's own library, excluding BOS and EOS tokens. Texts longer than
    `chunk_chars` are split at boundaries that preserve tokenization, and the chunks are batched by
    byte size, so a very long text needs no more working memory than many short ones.

    Null and empty texts have a count of 0. Null and duplicate `doc_id` values pass through, and
    empty input returns an empty DataFrame.
    """
    if chunk_chars < 1:
        raise ValueError("a chunk needs at least one character")
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_file)

    def count_batch_tokens(batch: pa.RecordBatch) -> Columns:
        lengths = load_tokenizer(tokenizer_broadcast.value).lengths(
            batch["text"], chunk_chars
        )
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": batch["n_bytes"],
            "n_tokens": lengths,
        }

    texts = select_clean_texts(documents).withColumn(
        "n_bytes", F.octet_length("text").cast("long")
    )
    return map_texts(
        texts, count_batch_tokens, "doc_id long, n_bytes long, n_tokens long"
    )
