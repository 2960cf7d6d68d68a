"""Tests for the classifiers on small synthetic datasets with known solutions."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from tiercraft.ml import shards as sharding
from tiercraft.ml.binning import fit_bin_edges
from tiercraft.ml.dataset import Dataset
from tiercraft.ml.forest import model as forest_model
from tiercraft.ml.forest.trees import Trees
from tiercraft.ml.network import NeuralNetwork
from tiercraft.ml.shards import Sharding, sharded
from tiercraft.ml.svm import KernelSvm
from tiercraft.operators.sampling import SPLIT_80_20, stratified_folds
from tiercraft.session import create_local_dataframe


def examples(spark, features, labels):
    rows = zip(
        range(len(labels)),
        np.asarray(features, float).tolist(),
        np.asarray(labels).tolist(),
    )
    return create_local_dataframe(
        spark, rows, "row_id bigint, features array<double>, actual int"
    )


def make_concentric_rings(spark, n_rows, seed):
    """Generate three concentric rings in two features, plus a low-variance noise feature and a constant feature."""
    rng = np.random.default_rng(seed)
    labels = np.arange(n_rows) % 3
    angle = rng.uniform(0, 2 * np.pi, n_rows)
    radius = 0.5 + labels + rng.normal(0, 0.08, n_rows)
    columns = [
        radius * np.cos(angle),
        radius * np.sin(angle),
        rng.normal(0, 0.1, n_rows),
        np.ones(n_rows),
    ]
    return examples(spark, np.column_stack(columns), labels)


def test_kernel_svm_converges_to_exact_optimum(spark):
    """Using every row as a landmark makes the kernel exact, so the fit must match a solution of the dual problem."""
    rng = np.random.default_rng(0)
    features = rng.normal(size=(80, 3))
    signs = np.sign(features[:, 0] * features[:, 1] + rng.normal(0, 0.3, 80))
    svm = KernelSvm(c=2.0, gamma=0.5, n_landmarks=80)
    model = svm.fit(examples(spark, features, (signs < 0).astype(int))).machine

    kernel = np.exp(-0.5 * ((features[:, None] - features) ** 2).sum(axis=2))
    duals = np.zeros(80)
    for _ in range(3000):
        unprojected = duals + 0.03 * (
            1.25 - signs * (kernel @ (duals * signs)) - 0.5 * duals / svm.c
        )
        low, high = -10.0, 10.0
        while high - low > 1e-9:
            shift = (low + high) / 2
            duals = (unprojected - shift * signs).clip(0, svm.c)
            low, high = (shift, high) if duals @ signs > 0 else (low, shift)
    landmark_kernel = np.exp(
        -0.5 * ((features[:, None] - model.landmarks) ** 2).sum(axis=2)
    )
    decision_values = (
        landmark_kernel @ model.coefficients[:-1, 0] + model.coefficients[-1, 0]
    )
    np.testing.assert_allclose(
        decision_values, kernel @ (duals * signs) + shift / 0.03, atol=0.05
    )


def load_trunk_trees(model):
    return Trees.from_bytes(
        model.parts.where(f"bundle = {forest_model.TOP_TREES_ID}").first().trees
    )


def slope(spark):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(2_000, 9))
    return examples(
        spark,
        features,
        np.digitize(features[:, :4].sum(axis=1) + rng.normal(size=2_000), [-1, 1]),
    )


def test_bin_edges_use_all_rows_and_are_independent_of_partitioning(spark):
    features_expr = "array(double(id = 123456), id + IF(id = 7, 1e18, 0)) AS features"
    edges, partitioned_edges = (
        fit_bin_edges(
            spark.range(0, 256_000, 1, n).selectExpr("id AS row_id", features_expr)
        )
        for n in (1, 7)
    )
    assert edges == partitioned_edges and edges[0] == [0.0]
    assert edges[1] == pytest.approx(range(2_000, 256_000, 2_000), abs=500)


def test_tree_aggregation_sums_many_shards(spark):
    with sharded(
        make_concentric_rings(spark, 120, 0).selectExpr("*", "1 AS fold_no"),
        Sharding(most_rows=3),
    ) as shards:
        assert shards.tier_counts().tolist() == [40, 40, 40]


def test_scaler_is_fit_on_train_split_only(spark):
    matrix_df = spark.range(200).selectExpr(
        "id AS row_id", "double(id * id) AS x", "int(id % 4) AS developer_tier"
    )
    dataset = Dataset.prepare(matrix_df, SPLIT_80_20)
    train_features = np.stack(dataset.split("train").toPandas().features)
    assert (
        len(train_features),
        train_features.mean(),
        train_features.std(),
    ) == pytest.approx((120, 0, 1))
