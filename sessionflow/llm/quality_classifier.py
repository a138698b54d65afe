"""Document quality classifier using histogram gradient-boosted trees over text features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.batches import Columns, map_texts
from sessionflow.llm.boosting import Boosting, Forest, fit_forest
from sessionflow.llm.corpus import select_clean_texts
from sessionflow.llm.labels import clean_labels
from sessionflow.llm.text_features import text_features
from sessionflow.runtime import materialize, ship_package

FEATURES = list(text_features(pa.array([""])))
MAX_TRAINING_ROWS = 200_000


def quality_scores(
    documents: DataFrame,
    labels: DataFrame,
    boosting_params: Boosting = Boosting(),
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train a quality classifier on `labels` and score every document.

    Returns one row per input row with `doc_id` and `score`, the probability that `quality` is 1.

    Texts are read once and are the only source of features. The model is trained on at most
    `max_training_rows` labelled rows, sampled by hash. A null text is scored as an empty one, with
    all features 0. Null and duplicate ids pass through. If there are no valid labels, every score
    is 0.5. Empty input returns an empty DataFrame.
    """
    features = materialize(document_features(documents), "quality-features")
    return apply_forest(
        features, train_forest(features, labels, boosting_params, max_training_rows)
    )


def document_features(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and one column per feature in `FEATURES`."""

    def extract_features(batch: pa.RecordBatch) -> Columns:
        features = text_features(batch["text"])
        return {"doc_id": batch["doc_id"]} | {
            name: features[name].astype("f") for name in FEATURES
        }

    schema = ", ".join(["doc_id long", *(f"{name} float" for name in FEATURES)])
    return map_texts(select_clean_texts(documents), extract_features, schema)


def train_forest(
    features: DataFrame,
    labels: DataFrame,
    boosting_params: Boosting = Boosting(),
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> Forest:
    """Train the forest on a sample of at most `max_training_rows` rows.

    Labels with no matching document do not count toward the limit.
    """
    sample_key = F.xxhash64("doc_id")
    valid_labels = clean_labels(labels, "quality").join(
        features.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = valid_labels.orderBy(sample_key).limit(max_training_rows)
    labelled = features.join(F.broadcast(sampled_labels), "doc_id").distinct()
    sample = labelled.orderBy(sample_key, *FEATURES).limit(max_training_rows).toArrow()
    return fit_forest(
        _to_feature_matrix(sample), sample["label"].to_numpy(), boosting_params
    )


def apply_forest(features: DataFrame, forest: Forest) -> DataFrame:
    """Return `doc_id` and `score` for each row of `document_features` output from any corpus."""

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = forest.probabilities(_to_feature_matrix(batch))
        return pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    ship_package(features.sparkSession)
    return features.mapInArrow(
        lambda batches: map(score_batch, batches), "doc_id long, score double"
    )


def _to_feature_matrix(features: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([features[name].to_numpy() for name in FEATURES])
