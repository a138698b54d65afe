import numpy as np
import pyarrow as pa
import pytest

from sessionflow.llm import model_files
from sessionflow.llm.boosting import Boosting, fit_forest
from sessionflow.llm.toxicity_model import Network, fit_toxicity
from tests.llm.support import generate_words
from tests.llm.test_toxicity import insert_insult


@pytest.mark.parametrize(
    "labels", [[0, 1] * 20, [1] * 40], ids=["trained", "one label"]
)
def test_toxicity_model_round_trip_preserves_scores(spark, tmp_path, labels):
    word_lists = [
        insert_insult(generate_words(n, 70), n) if n % 2 else generate_words(n, 70)
        for n in range(40)
    ]
    texts = pa.array(map(" ".join, word_lists))
    model = fit_toxicity(texts, np.array(labels), Network(stride=20, steps_per_pass=5))
    model_files.save_toxicity(spark, model, f"{tmp_path}/model.npz")
    loaded = model_files.load_toxicity(spark, f"{tmp_path}/model.npz")
    assert loaded.network == model.network
    assert loaded.scores(texts).tolist() == model.scores(texts).tolist()


def test_forest_round_trips_and_rejects_overwrites_and_incompatible_loads(
    spark, tmp_path, monkeypatch
):
    features = np.random.default_rng(0).normal(size=(200, 3))
    path = f"{tmp_path}/trees.npz"
    forest = fit_forest(features, (features[:, 1] > 0).astype(int), Boosting(trees=5))
    model_files.save_forest(spark, forest, path)
    loaded = model_files.load_forest(spark, path)
    assert (
        loaded.probabilities(features).tolist()
        == forest.probabilities(features).tolist()
    )

    with pytest.raises(FileExistsError):
        model_files.save_forest(spark, forest, path)
    with pytest.raises(ValueError, match="no toxicity model"):
        model_files.load_toxicity(spark, path)
    monkeypatch.setattr(model_files, "FEATURES", ["another"])
    with pytest.raises(ValueError, match="other statistics"):
        model_files.load_forest(spark, path)
