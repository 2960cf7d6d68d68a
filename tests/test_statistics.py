"""Tests comparing statistical reports with NumPy, pandas and closed-form results."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.support import records
from tiercraft.functions.statistics import student_t_p_value
from tiercraft.operators import evaluation
from tiercraft.operators.partials import reduce_partitions
from tiercraft.plans import exploration
from tiercraft.schema import TIER_NAMES
from tiercraft.session import create_local_dataframe


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def table(data_dir):
    return pd.read_parquet(f"{data_dir}/dev_profiles.parquet").replace(
        [math.inf, -math.inf], math.nan
    )


@pytest.mark.parametrize("t", [0.0, 1e-4, 0.5, 1.7, -3.0, 40.0])
def test_student_t_p_value_matches_closed_forms(t):
    assert student_t_p_value(t, 1) == pytest.approx(
        1 - 2 / math.pi * math.atan(abs(t)), rel=1e-10
    )
    assert student_t_p_value(t, 2) == pytest.approx(
        1 - abs(t) / math.sqrt(2 + t * t), rel=1e-10
    )
    assert student_t_p_value(t, 10**8) == pytest.approx(
        math.erfc(abs(t) / math.sqrt(2)), rel=1e-5
    )
    assert student_t_p_value(t, 10**12) == pytest.approx(
        math.erfc(abs(t) / math.sqrt(2)), rel=1e-5
    )


def test_entropy_score_fit_matches_numpy(spark, data_dir, table):
    x, y = table[["language_entropy", "assessed_score"]].dropna().to_numpy().T
    (fit,) = records(exploration.entropy_score_fit(spark, data_dir))
    assert fit["n_pairs"] == len(x) and fit["pearson_r"] == pytest.approx(
        np.corrcoef(x, y)[0, 1]
    )
    assert [fit["slope"], fit["intercept"]] == pytest.approx(np.polyfit(x, y, 1))


def test_tree_reduce_preserves_partition_order(spark):
    actual = reduce_partitions(
        spark.range(0, 100, numPartitions=11),
        lambda batches: (batch["id"].to_pylist() for batch in batches),
        lambda left, right: left + right,
        fan_in=3,
    )
    assert actual == list(range(100))


def test_pca_matches_numpy_svd(spark, data_dir, table):
    columns = list(exploration.PCA_COLUMNS)
    complete_cases = table.dropna(subset=[*columns, "developer_tier"]).sort_values(
        "row_id"
    )[columns]
    scaled = (
        (complete_cases - complete_cases.mean()) / complete_cases.std(ddof=0)
    ).to_numpy()
    _, singular_values, components = np.linalg.svd(scaled, full_matrices=False)
    components *= np.sign([[max(component, key=abs)] for component in components])
    ratios = (singular_values**2 / (singular_values**2).sum())[:10]

    variance = exploration.pca_variance(spark, data_dir).toPandas()
    np.testing.assert_allclose(variance.variance_ratio, ratios, atol=1e-15)
    assert list(variance.index[variance.first_to_reach_80]) == list(
        np.flatnonzero(ratios.cumsum() >= 0.8)[:1]
    )
    projection = (
        exploration.pca_projection(spark, data_dir).toPandas().sort_values("row_id")
    )
    np.testing.assert_allclose(
        projection.filter(like="pc"), scaled @ components[:10].T, atol=1e-8
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir, table):
    estimates = records(exploration.approx_quantiles(spark, data_dir))
    assert len(estimates) == 26 * 4
    for row in estimates:
        values = table[row["column_name"]].dropna()
        level = row["percentile_no"] / 100
        assert row["n_values"] == len(values)
        assert (values < row["estimate"]).sum() <= (level + 0.001) * len(values) + 1
        assert (values <= row["estimate"]).sum() >= (level - 0.001) * len(values) - 1


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir, table):
    groups = {"All": table} | {
        name: table[table.developer_tier == tier]
        for tier, name in enumerate(TIER_NAMES)
    }
    estimates = records(exploration.approx_distinct_counts(spark, data_dir))
    assert len(estimates) == 30 * 4
    for row in estimates:
        values = groups[row["group_name"]][row["column_name"]]
        assert row["n_values"] == values.count()
        assert row["distinct_estimate"] == pytest.approx(
            values.nunique(), rel=0.03, abs=1
        )


def test_macro_f1_is_unweighted_mean_over_observed_tiers(spark):
    rows = [("three", int(a), int(p)) for a, p in zip("0000111222", "0001112221")] + [
        ("two", 0, 0),
        ("two", 0, 1),
    ]
    metrics_df = evaluation.macro_metrics(
        create_local_dataframe(
            spark, rows, "model_name string, actual int, predicted int"
        )
    )
    assert metrics_df.orderBy("model_name").select(
        "f1_macro", "accuracy"
    ).collect() == [(0.6984, 0.7), (0.3333, 0.5)]
