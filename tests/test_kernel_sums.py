"""Tests for aggregating kernel SVM losses and gradients for multiple folds in one pass."""

import numpy as np

from tiercraft.ml import svm
from tiercraft.ml.shards import Block


def test_hinge_sums_share_similarities_and_compute_per_fold_losses_and_gradients(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    row_counts = []
    similarity = svm._similarity
    features = rng.normal(size=(2_400, 4))
    labels = rng.integers(3, size=2_400)
    fold_ids = np.arange(2_400) % 3
    landmarks = [
        features[indices] for indices in ([1, 2, 4, 1], [0, 2, 3, 0], [0, 1, 3, 4])
    ]
    trials = [
        (fold, points, 0.3, rng.normal(size=(5, 6)))
        for fold, points in enumerate(landmarks)
    ]
    monkeypatch.setattr(
        svm, "_similarity", lambda x, y: row_counts.append(len(x)) or similarity(x, y)
    )
    (sums,) = svm._hinge_sums(
        trials, [Block(0, features, np.arange(2_400), labels, fold_ids)]
    )
    assert sum(row_counts) == 2_400

    for (fold, points, gamma, coefficients), (loss, gradient) in zip(
        trials, sums, strict=True
    ):
        train_mask = fold_ids != fold
        kernel = np.exp(
            -gamma * ((features[train_mask, None] - points) ** 2).sum(axis=2)
        )
        kernel = np.column_stack([kernel, np.ones(len(kernel))])
        signs = np.tile(svm.PAIRWISE_SIGNS, 2)[labels[train_mask]]
        slack = (1.25 - signs * (kernel @ coefficients)).clip(0) * (signs != 0)
        np.testing.assert_allclose(
            loss, np.where(slack < 0.5, slack**2, slack - 0.25).sum(axis=0)
        )
        np.testing.assert_allclose(
            gradient, -(np.minimum(2 * slack, 1) * signs).T @ kernel
        )
