"""Tests for post-training jobs: feature review, drift, score history and retraining."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_same_rows, macro_f1, records
from tiercraft.operators import activity as signals
from tiercraft.operators import drift
from tiercraft.operators.scoring import rule_scores
from tiercraft.plans import activity
from tiercraft.sources.csv_files import read_csv
from tiercraft.sources.tables import read_table


def expected_drift(train, new):
    points = np.union1d(train.round(9), new.round(9))
    ecdfs = [
        np.searchsorted(np.sort(sample.round(9)), points, "right") / len(sample)
        for sample in (train, new)
    ]
    shift = (new.mean() - train.mean()) / (
        train.std(ddof=0) if train.nunique() > 1 else 1
    )
    return pytest.approx(
        (
            len(train),
            len(new),
            train.mean(),
            new.mean(),
            shift,
            np.abs(ecdfs[0] - ecdfs[1]).max(),
        )
    )


def test_drift_for_equal_constant_shifted_and_empty_inputs(spark):
    train = pd.DataFrame(
        {"equal": [0.3, -0.0, 2, 2], "constant": 5.0, "shifted": [1.0, 1, 3, 3]}
    )
    new = pd.DataFrame(
        {
            "equal": [0.1 + 0.2, 0, 2, 2] * 3,
            "constant": 7.5,
            "shifted": [1.0, 3, 3, 9] * 3,
        }
    )
    train, new, feature_names = (
        spark.createDataFrame(train),
        spark.createDataFrame(new),
        list(train),
    )
    actual = {
        row.feature_name: row[-2:]
        for row in drift.feature_drift(train, new, feature_names).collect()
    }
    assert actual == {
        "equal": (pytest.approx(0), 0),
        "constant": (2.5, 1),
        "shifted": (2, 0.25),
    }
    assert drift.feature_drift(train, new.limit(0), ["shifted"]).first()[1:] == (
        4,
        0,
        2,
        None,
        None,
        None,
    )


def test_drift_is_exact_across_many_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    train, new = (
        pd.DataFrame(np.random.default_rng(n).normal(size=(n, 2)), columns=["a", "b"])
        for n in (900, 400)
    )
    for row in drift.feature_drift(
        session.createDataFrame(train), session.createDataFrame(new), ["a", "b"]
    ).collect():
        assert row[1:] == expected_drift(train[row.feature_name], new[row.feature_name])


@pytest.mark.side_by_side
@pytest.mark.parametrize("tables", ["ordinary", "awkward"])
def test_history_matches_scoring_each_date_independently(
    spark, medium_dir, awkward_dir, tables
):
    data_dir = {"ordinary": medium_dir, "awkward": awkward_dir}[tables]
    history_df = activity.score_history(spark, data_dir)
    accounts, repos, events = (
        read_table(spark, data_dir, f"dev_{name}")
        for name in ("accounts", "repos", "activity")
    )
    for date in (dt.date(2025, 2, 1), dt.date(2025, 5, 1), dt.date(2026, 1, 1)):
        snapshots = (
            df.where(f"created_at < TIMESTAMP_NTZ '{date}'") for df in (accounts, repos)
        )
        profiles_df = signals.profiles_from_activity(*snapshots, events, date)
        expected_df = rule_scores(profiles_df, ["account_id"], unrounded=True).drop(
            "tier_name"
        )
        assert_same_rows(
            records(
                history_df.where(history_df.as_of_date == date)[expected_df.columns]
            ),
            records(expected_df),
        )
    history_pdf = history_df.toPandas().sort_values("as_of_date")
    assert history_pdf.as_of_date.nunique() == 12
    np.testing.assert_array_equal(
        history_pdf.previous_tier, history_pdf.groupby("account_id").tier.shift()
    )
    np.testing.assert_array_equal(
        history_pdf.score_change, history_pdf.groupby("account_id").score.diff()
    )


def test_history_rerun_overwrites_only_its_date_partitions(spark, small_dir, tmp_path):
    first_run_df = activity.score_history(
        spark, small_dir, tmp_path, dt.date(2025, 2, 15), dt.date(2025, 5, 1)
    )
    activity.score_history(
        spark, small_dir, tmp_path, dt.date(2025, 5, 1), dt.date(2025, 5, 1)
    )
    columns = ["account_id", "as_of_date", "score"]
    assert_same_rows(
        records(spark.read.parquet(f"{tmp_path}/history")[columns]),
        records(first_run_df[columns]),
    )
    assert {row.as_of_date.month for row in first_run_df.collect()} == {3, 4, 5}


def test_retrained_model_outperforms_profile_model_and_scores_accounts(
    spark, large_dir, tmp_path
):
    pdf = (
        activity.retrain_on_accounts(spark, large_dir, tmp_path)
        .toPandas()
        .set_index("account_id")
        .sort_index()
    )
    test = pdf[pdf.split_name == "test"]
    assert (
        pdf.actual.isna().equals(pdf.split_name.isna())
        and abs(len(test) - pdf.actual.count() / 5) < 3
    )
    assert macro_f1(test.actual, test.predicted) > max(
        0.7, macro_f1(test.actual, test.predicted_before)
    )
    f1_by_model = dict(
        read_csv(spark, f"{tmp_path}/metrics")
        .select("model_name", "f1_macro")
        .collect()
    )
    assert f1_by_model["before"] == round(
        macro_f1(test.actual, test.predicted_before), 4
    )

    scores_pdf = activity.score_accounts(
        spark, large_dir, model_dir=f"{tmp_path}/classifier"
    ).toPandas()
    assert scores_pdf.set_index("account_id").tier.sort_index().equals(pdf.predicted)


def test_score_accounts_trains_baseline_when_no_classifier_is_given(
    spark, medium_dir, tmp_path
):
    scores_df = activity.score_accounts(spark, medium_dir, tmp_path)
    assert scores_df.count() == read_table(spark, medium_dir, "dev_accounts").count()
    labeled_df = scores_df.join(
        read_table(spark, medium_dir, "account_labels"), "account_id"
    ).where("developer_tier >= 0")
    assert (
        labeled_df.toPandas()
        .groupby("developer_tier")
        .score.mean()
        .is_monotonic_increasing
    )
    assert (tmp_path / "classifier/model_kind").read_text() == "LogisticModel"
