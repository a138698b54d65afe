"""Corpus helpers for text cleaning, row keys and filtering, using only built-in Spark functions."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.sources.files import FileSystem

MIB = 1 << 20


def clean_text() -> Column:
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def row_key(*extra_cols: str) -> Column:
    """Build a join key from `doc_id` and a content hash, since ids may be null or duplicated."""
    content_hash = F.xxhash64(
        clean_text(), *(F.to_json(F.array(name)) for name in extra_cols)
    )
    return F.concat_ws(":", F.col("doc_id").cast("long"), content_hash)


def select_clean_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and a non-null, valid UTF-8 `text`."""
    return documents.select(F.col("doc_id").cast("long"), clean_text().alias("text"))


def without(
    documents: DataFrame, rejected: DataFrame, key: Column | None = None
) -> DataFrame:
    """Anti-join `documents` against the `row_key` values of `rejected`."""
    key_col = unique_column_name(documents, "rejected_key")
    condition = (row_key() if key is None else key) == F.col(key_col)
    return documents.join(
        rejected.select(F.col("row_key").alias(key_col)), condition, "left_anti"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition if the input comes from so few small files that most cores would stay idle."""
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if 2 * len(files) > cores:
        return df
    total_bytes = sum(
        FileSystem(spark, path).size(path) for path in map(unquote, files)
    )
    num_tasks = min(cores, total_bytes // MIB)
    return (
        df.repartition(num_tasks)
        if len(files) < num_tasks and total_bytes < cores * 64 * MIB
        else df
    )
