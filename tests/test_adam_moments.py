"""Tests for Adam updates on weights with vanishing gradients."""

import numpy as np

from tiercraft.ml import layers


def train(n_steps):
    """Run Adam with one mostly inactive unit and return the final weights and the smallest nonzero moment seen."""
    state = {
        name: np.zeros(2, np.float32) for name in ("weights", "first", "second")
    } | {"steps": np.zeros(1)}
    min_moment = np.inf
    for step in range(n_steps):
        is_active = step in (0, n_steps - 1)
        layers.adam_step(
            state, np.array([1e-14 * is_active, np.cos(step)], np.float32), 0.001
        )
        moments = abs(np.concatenate([state["first"], state["second"]]))
        min_moment = moments.min(where=moments > 0, initial=min_moment)
    return state["weights"], min_moment


def test_flushing_moments_avoids_subnormals_without_changing_weights(monkeypatch):
    weights, min_moment = train(20_000)
    assert min_moment >= np.finfo(np.float32).smallest_normal

    monkeypatch.setattr(layers, "_NEGLIGIBLE_MOMENTS", {})
    expected, min_moment = train(20_000)
    assert min_moment < np.finfo(np.float32).smallest_normal
    np.testing.assert_array_equal(weights, expected)
