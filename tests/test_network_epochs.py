"""Tests for the epochs run during neural network training."""

import pytest

from tests.test_models import make_concentric_rings
from tiercraft.ml import network


@pytest.mark.parametrize("max_epochs", [2, 25])
def test_every_trained_epoch_is_recorded_in_history(spark, monkeypatch, max_epochs):
    trained_epochs = []
    original_run_epoch = network._run_epoch

    def spy_run_epoch(shards, trainer, initial_state, epoch_no, learning_rate):
        if learning_rate is not None:
            trained_epochs.append((epoch_no, learning_rate))
        return original_run_epoch(
            shards, trainer, initial_state, epoch_no, learning_rate
        )

    monkeypatch.setattr(network, "_run_epoch", spy_run_epoch)
    estimator = network.NeuralNetwork(
        max_epochs=max_epochs, learning_rate=0.01, plateau_epochs=2, patience=5
    )
    validation_df = make_concentric_rings(spark, 90, 1).selectExpr(
        "row_id", "features", "(actual + 1) % 3 AS actual"
    )
    history = estimator.fit(make_concentric_rings(spark, 300, 0), validation_df).history
    assert trained_epochs == [
        (epoch.epoch_no, epoch.learning_rate) for epoch in history
    ]
    assert max_epochs == 2 or history[-1].learning_rate < 0.01
