"""Score and filter toxic documents with a recurrent network trained on labelled documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.llm.batches import releasing, slice_texts_by_size
from sessionflow.llm.corpus import (
    MIB,
    clean_text,
    ensure_min_partitions,
    select_clean_texts,
)
from sessionflow.llm.labels import clean_labels
from sessionflow.llm.toxicity_model import Network, ToxicityModel, fit_toxicity
from sessionflow.runtime import ship_package


@dataclass(frozen=True)
class TrainingSample:
    """Limits for the hash-based training sample: rows per class and total `text_bytes`.

    Texts are deduplicated and never truncated. Texts over 1/16 of `text_bytes` are skipped.
    """

    toxic_rows: int = 1500
    clean_rows: int = 4500
    text_bytes: int = 16 * MIB


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample: TrainingSample = TrainingSample(),
    network: Network = Network(),
) -> ToxicityModel:
    """Train the network on a bounded sample of the documents whose `toxic` label is 0 or 1.

    A single-class sample gives a model that predicts that class. An empty sample gives one that
    predicts 0.
    """
    valid_labels, id_hash = clean_labels(labels, "toxic"), F.xxhash64("doc_id")
    valid_labels = valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    clean_sample, toxic_sample = (
        valid_labels.filter(F.col("label") == label).orderBy(id_hash).limit(max_rows)
        for label, max_rows in enumerate((sample.clean_rows, sample.toxic_rows))
    )
    text_size = F.octet_length("text")
    sort_keys = [F.xxhash64("text"), "label"]
    training_data = (
        select_clean_texts(documents)
        .join(F.broadcast(clean_sample.union(toxic_sample)), "doc_id")
        .filter(text_size <= sample.text_bytes // 16)
        .select("text", "label")
        .distinct()
        .orderBy(*sort_keys)
        .limit(sample.clean_rows + sample.toxic_rows)
        .withColumn("so_far", F.sum(text_size).over(Window.orderBy(*sort_keys)))
        .filter(F.col("so_far") <= sample.text_bytes)
        .toArrow()
    )
    return releasing(fit_toxicity)(
        training_data["text"], training_data["label"].to_numpy(), network
    )


def toxicity_scores(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a `score` from 0 to 1 per input row, based on its top-scoring windows.

    The windows cover every word, and the score depends only on the text. Null texts and texts
    without words score 0. Null and duplicate ids are preserved. Empty input gives empty output.
    """
    score = _score(documents.sparkSession, model)
    return ensure_min_partitions(select_clean_texts(documents)).select(
        "doc_id", score.alias("score")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below `threshold`, filtering during the scan to avoid a join."""
    return ensure_min_partitions(documents).filter(
        _score(documents.sparkSession, model) < threshold
    )


def _score(spark: SparkSession, model: ToxicityModel) -> Column:
    ship_package(spark)
    # Safe to broadcast: the training sample bounds the size of the model.
    broadcast_model = spark.sparkContext.broadcast(model)

    @releasing
    def score_toxicity(texts: pa.Array) -> pa.Array:
        scores = [
            broadcast_model.value.scores(texts[rows])
            for rows in slice_texts_by_size(texts, 2 * MIB)
        ]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    # Marking the UDF nondeterministic stops the optimizer from pushing it below
    # `ensure_min_partitions` or evaluating it twice.
    score_udf = F.arrow_udf(score_toxicity, "double").asNondeterministic()
    return score_udf(clean_text())
