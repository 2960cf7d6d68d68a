"""Tests that run the training jobs on the stored tables and evaluate them on held-out data."""

import numpy as np
import pandas as pd
import pytest
from tests.support import assert_same_rows, macro_f1, records
from tiercraft.plans import classifiers
from tiercraft.schema import PROBABILITIES

MIN_F1 = 0.7


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "job",
    [
        classifiers.rbf_svm_tiers,
        classifiers.calibrated_svm,
        classifiers.random_forest_tiers,
        classifiers.gradient_boosting_tiers,
        classifiers.mlp_tiers,
    ],
)
def test_classifiers_are_accurate_and_calibrated(spark, medium_dir, job):
    scored_pdf = job(spark, medium_dir).toPandas()
    test_pdf = scored_pdf[scored_pdf.split_name == "test"]
    assert scored_pdf.row_id.is_unique and len(test_pdf) == pytest.approx(
        0.15 * len(scored_pdf), abs=3
    )
    assert macro_f1(test_pdf.actual, test_pdf.predicted) >= MIN_F1
    if job is not classifiers.rbf_svm_tiers:
        probabilities = test_pdf[list(PROBABILITIES)].to_numpy()
        np.testing.assert_allclose(
            probabilities.mean(axis=0),
            np.bincount(test_pdf.actual) / len(test_pdf),
            atol=0.05,
        )
        assert (
            -np.log(
                probabilities[range(len(test_pdf)), test_pdf.actual].clip(1e-6)
            ).mean()
            < 0.8
        )


def test_saved_classifier_reproduces_batch_predictions(spark, medium_dir, tmp_path):
    first_run = records(classifiers.batch_predict(spark, medium_dir, tmp_path))
    labelled_pdf = pd.DataFrame(first_run).query("actual in (0, 1, 2)")
    assert macro_f1(labelled_pdf.actual, labelled_pdf.predicted) >= MIN_F1
    assert_same_rows(
        records(
            classifiers.batch_predict(
                spark, medium_dir, model_dir=f"{tmp_path}/classifier"
            )
        ),
        first_run,
    )
