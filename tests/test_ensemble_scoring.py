"""Tests that the main job scores the test split with the ensemble only once."""

from types import SimpleNamespace

from pyspark.sql import functions as F

from tiercraft.ml.base import with_probabilities
from tiercraft.plans import classifiers


def test_scores_and_metrics_share_one_ensemble_scoring_pass(
    spark, awkward_dir, tmp_path, monkeypatch
):
    transform_calls = []

    def make_stub(name):
        def transform(df):
            transform_calls.append(name)
            return with_probabilities(
                df,
                F.array(
                    *(F.pmod(F.hash("row_id", F.lit(i)), 9) + 1.0 for i in range(3))
                ),
            )

        return SimpleNamespace(
            transform=transform, feature_importances=lambda: [0.0] * 33
        )

    monkeypatch.setattr(
        classifiers,
        "_fit_all",
        lambda _: {name: make_stub(name) for name in ("ensemble", "gbm", "svm")},
    )
    monkeypatch.setattr(classifiers.TierClassifier, "save", lambda *_: None)
    monkeypatch.setattr(classifiers.OutputFolder, "reports", lambda *_: None)
    scores_df = classifiers.train_and_score(spark, awkward_dir, tmp_path).where(
        "split_name = 'test'"
    )
    assert sorted(transform_calls) == ["ensemble", "gbm", "svm"]

    written_df = spark.read.csv(
        f"{tmp_path}/test_predictions", header=True, inferSchema=True
    )
    predictions = (
        written_df.where("model_name = 'ensemble'")
        .select("row_id", "actual", "predicted")
        .collect()
    )
    assert predictions and sorted(predictions) == sorted(
        scores_df.select("row_id", "actual", "tier").collect()
    )
