"""Save and load trained classifiers so new corpora can be scored consistently without labels.

Each model is a single NumPy archive on any file system that Spark can access. It contains only
arrays, so loading it executes no code. Saving never overwrites an existing file.
"""

from __future__ import annotations

import io
import json
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from sessionflow.llm.boosting import Forest
from sessionflow.llm.quality_classifier import FEATURES
from sessionflow.llm.toxicity_model import Lexicon, Network, ToxicityModel
from sessionflow.sources.files import FileSystem


def save_forest(spark: SparkSession, forest: Forest, path: str) -> None:
    _write(spark, path, "quality", inputs=FEATURES, **asdict(forest))


def load_forest(spark: SparkSession, path: str) -> Forest:
    """The stored trees. They are refused if they were fitted to other statistics than today's."""
    arrays = _read(spark, path, "quality")
    if arrays.pop("inputs").tolist() != FEATURES:
        raise ValueError(f"the trees in {path} were fitted to other statistics")
    return Forest(base=arrays.pop("base").item(), **arrays)


def save_toxicity(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    arrays = dict(model.weights or {})
    for index, lexicon in enumerate(model.lexicons):
        arrays |= {f"{name}_{index}": values for name, values in vars(lexicon).items()}
    network_json = json.dumps(asdict(model.network))
    _write(spark, path, "toxicity", network=network_json, prior=model.prior, **arrays)


def load_toxicity(spark: SparkSession, path: str) -> ToxicityModel:
    arrays = _read(spark, path, "toxicity")
    network = Network(**json.loads(arrays.pop("network").item()))
    prior = arrays.pop("prior").item()

    def pop_lexicon(index: int) -> Lexicon:
        keys, *rest = (
            arrays.pop(f"{field}_{index}")
            for field in ("keys", "embeddings", "evidence")
        )
        return Lexicon(pa.array(keys), *rest)

    lexicons = tuple(
        map(pop_lexicon, range(sum(name.startswith("keys_") for name in arrays)))
    )
    return ToxicityModel(network, prior, lexicons, weights=arrays or None)


def _write(spark: SparkSession, path: str, kind: str, **arrays: ArrayLike) -> None:
    buffer = io.BytesIO()
    np.savez_compressed(buffer, kind=kind, **arrays)
    FileSystem(spark, path).create(path, buffer.getvalue())


def _read(spark: SparkSession, path: str, kind: str) -> dict[str, np.ndarray]:
    arrays = dict(
        np.load(io.BytesIO(FileSystem(spark, path).read(path)), allow_pickle=False)
    )
    if arrays.pop("kind", None) != kind:
        raise ValueError(f"{path} is no {kind} model")
    return arrays
