"""Tests for the numerical routines that run inside training tasks."""

import math

import numpy as np
import pytest
from tiercraft.ml.layers import Layers, adam_step
from tiercraft.ml.network import EpochMetrics, PlateauScheduler


@pytest.mark.parametrize("batch_norm", [True, False])
@pytest.mark.parametrize("dropout", [(0.0, 0.0), (0.3, 0.2)])
def test_network_gradient_matches_finite_differences(batch_norm, dropout):
    rng = np.random.default_rng(0)
    layers = Layers((4, 6, 5, 3), batch_norm, dropout)
    state = layers.initial_state(rng)
    state["weights"] += rng.normal(0, 0.2, len(state["weights"]))
    features = rng.normal(size=(12, 4))
    labels = rng.integers(3, size=12)
    sample_weights = rng.dirichlet(np.ones(12))

    def evaluate(delta):
        perturbed_state = state | {"weights": state["weights"] + delta}
        log_p, gradient = layers.gradient(
            perturbed_state, features, labels, sample_weights, np.random.default_rng(1)
        )
        return -log_p[range(12), labels] @ sample_weights, gradient

    numerical_grad = [
        (evaluate(step)[0] - evaluate(-step)[0]) / 2e-6
        for step in 1e-6 * np.eye(len(state["weights"]))
    ]
    np.testing.assert_allclose(evaluate(0)[1], numerical_grad, atol=1e-6)


def test_first_adam_step_size_equals_learning_rate():
    state = {name: np.zeros(2) for name in ("weights", "first", "second")} | {
        "steps": np.zeros(1)
    }
    adam_step(state, np.array([5.0, -0.01]), 0.001)
    np.testing.assert_allclose(state["weights"], [-0.001, 0.001], rtol=1e-5)


def test_learning_rate_halves_every_eight_epochs_on_plateau():
    scheduler = PlateauScheduler(1.0, 8, "loss")
    learning_rates = []
    for epoch, loss in enumerate([1.0] + [0.99995] * 16 + [0.5] * 3, 1):
        learning_rates.append(scheduler.learning_rate)
        scheduler.record(EpochMetrics(epoch, 0, loss, 0, 0, scheduler.learning_rate))
    assert learning_rates == [1.0] * 9 + [0.5] * 8 + [0.25] * 3
    assert scheduler.best_epoch == 18
