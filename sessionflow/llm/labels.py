"""Binary label cleaning and holdout splits for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `folds`, equals `fold`.

    Null ids belong to no fold.
    """
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False)
    )


def clean_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one `doc_id` and `label` row per document.

    Drops nulls, non-binary values and documents with conflicting labels.
    """
    label = F.col(label_col).try_cast("int")
    return (
        labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.when(F.min(label) == F.max(label), F.min(label)).alias("label"))
        .filter(F.col("label").isNotNull())
    )
