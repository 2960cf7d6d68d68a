"""Tests that reports preserve their schema on empty and single-row tables."""

import pytest

from tests.support import make_profile_rows, write_tables
from tiercraft.cli import find_jobs

JOBS = find_jobs()
TRAINING_MODULES = ("classifiers", "selection", "neural", "stages", "label_audit")
TRAINING_JOBS = {
    name for name, job in JOBS.items() if job.__module__.endswith(TRAINING_MODULES)
}
TRAINING_JOBS |= {"retrain_on_accounts", "score_accounts", "stream_external_scoring"}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def lone_dir(tmp_path_factory):
    prediction = {"row_id": 1, "model_name": "svm", "p0": 1.0, "p1": 0.0, "p2": 0.0}
    profiles = make_profile_rows({"stars_received": None, "has_ci_pct": None})
    return write_tables(
        tmp_path_factory.mktemp("lone"),
        dev_profiles=profiles,
        model_outputs=[prediction],
    )


def test_training_without_labels_raises_value_error(spark, empty_dir):
    with pytest.raises(ValueError, match="no row has a developer_tier"):
        JOBS["logistic_tiers"](spark, empty_dir)


@pytest.mark.parametrize("name", ["pca_variance", "pca_projection"])
def test_pca_returns_no_rows_for_zero_variance_input(spark, tmp_path, name):
    assert JOBS[name](
        spark, write_tables(tmp_path, dev_profiles=make_profile_rows({}, {}, {}))
    ).isEmpty()
