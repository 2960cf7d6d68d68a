"""Tests for rotating the kernel SVM bases of multiple folds onto their principal axes in one pass."""

from types import SimpleNamespace

import numpy as np

from tiercraft.ml import svm
from tiercraft.ml.shards import Block


def test_decorrelate_shares_similarities_and_computes_per_fold_axes(monkeypatch):
    rng = np.random.default_rng(0)
    row_counts = []
    similarity = svm._similarity
    features = rng.normal(size=(900, 4))
    fold_ids = np.arange(900) % 3
    landmarks = [
        features[indices] for indices in ([1, 2, 4, 1], [0, 2, 3, 0], [0, 1, 3, 4])
    ]
    spaces = [
        svm._KernelSpace(fold, points, 0.3, svm._whitening_matrix(points, 0.3), [0])
        for fold, points in enumerate(landmarks)
    ]
    blocks = [Block(0, features, np.arange(900), fold_ids, fold_ids)]
    shards = SimpleNamespace(
        sum=lambda aggregate, *args: next(aggregate(*args, blocks))
    )
    monkeypatch.setattr(
        svm, "_similarity", lambda x, y: row_counts.append(len(x)) or similarity(x, y)
    )
    rotated, spectra = svm._decorrelate(shards, spaces)
    assert sum(row_counts) == 900

    for before, after, spectrum in zip(spaces, rotated, spectra, strict=True):
        projected = (
            svm._rbf_kernel(
                features[fold_ids != before.held_out], before.landmarks, 0.3
            )
            @ after.basis
        )
        np.testing.assert_allclose(
            projected.T @ projected, np.diag(spectrum), atol=1e-6
        )
        np.testing.assert_allclose(
            after.basis @ after.basis.T, before.basis @ before.basis.T, atol=1e-9
        )
