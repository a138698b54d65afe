"""Count and re-expand duplicate rows without concentrating them in a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.runtime import get_shuffle_partitions


def count_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows and count their occurrences in `copies`, using map-side aggregation."""
    return df.groupBy(df.columns).agg(F.count("*").alias("copies"))


def expand_duplicates(df: DataFrame, chunk: int | Column) -> DataFrame:
    """Repeat each row `copies` times, numbered from 0 in `copy_no`, at most `chunk` per task."""
    copies = F.col("copies")
    offset = F.col("copy_offset")
    offsets = F.explode(F.sequence(F.lit(0), copies - 1, F.lit(chunk)))
    return (
        df.withColumn("copy_offset", offsets)
        .repartition(
            get_shuffle_partitions(df.sparkSession), *df.columns, "copy_offset"
        )
        .withColumn(
            "copy_no",
            F.explode(F.sequence(offset, F.least(offset + chunk, copies) - 1)),
        )
        .drop("copies", "copy_offset")
    )
