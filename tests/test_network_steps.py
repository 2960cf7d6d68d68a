"""Tests for neural network memory usage and the correctness of buffer reuse."""

import tracemalloc

import numpy as np
import pytest

from tiercraft.ml import network
from tiercraft.ml.layers import Backpropagation, Dropout, Layers, adam_step
from tiercraft.ml.shards import Block

LAYERS = Layers((28, 128, 64, 3), True, (0.3, 0.2))
TIER_WEIGHTS = np.array([1, 2, 3], np.float32)


def train_block(n_rows):
    rng = np.random.default_rng(n_rows)
    block = Block(
        0,
        rng.normal(size=(n_rows, 28)),
        None,
        rng.integers(3, size=n_rows),
        np.ones(n_rows),
    )
    return network._split_off_validation(block)


@pytest.fixture
def fresh_bytes():
    """Yield a function that returns peak memory usage since its last call minus current usage, in bytes."""

    def measure():
        current, peak = tracemalloc.get_traced_memory()
        tracemalloc.reset_peak()
        return peak - current

    tracemalloc.start()
    yield measure
    tracemalloc.stop()


def test_training_step_does_not_allocate_layer_sized_arrays(monkeypatch, fresh_bytes):
    bytes_per_step = []

    def spy_adam_step(*args):
        adam_step(*args)
        bytes_per_step.append(fresh_bytes())

    monkeypatch.setattr(network, "adam_step", spy_adam_step)
    initial_state = LAYERS.initial_state(np.random.default_rng(0))
    list(
        network._Trainer(LAYERS, TIER_WEIGHTS, 128, 0).train_shard(
            initial_state, 1, 0.001, [train_block(1280)]
        )
    )
    assert len(bytes_per_step) == 10 and max(bytes_per_step[1:]) < 128 * 128 * 4


def test_inference_scores_all_rows_with_bounded_memory(fresh_bytes):
    rng = np.random.default_rng(0)
    state = LAYERS.initial_state(rng)
    features = rng.normal(size=(10_000, 28))
    fresh_bytes()
    log_probs = LAYERS.log_probabilities(state, features)
    assert fresh_bytes() < features.nbytes
    expected = [
        LAYERS.log_probabilities(state, batch) for batch in np.split(features, 100)
    ]
    np.testing.assert_allclose(log_probs, np.concatenate(expected), rtol=1e-12)


@pytest.mark.parametrize(
    "layers",
    [LAYERS, Layers((28, 16, 32, 3), False, (0.0, 0.5)), Layers((28, 3), True, ())],
    ids=str,
)
def test_train_shard_matches_steps_without_buffer_reuse(layers):
    trainer = network._Trainer(layers, TIER_WEIGHTS, 128, 7)
    blocks = [*map(train_block, (383, 1, 0, 5, 255, 9, 383))]
    initial_state = layers.initial_state(np.random.default_rng(0))
    expected = {
        name: values.astype(np.float32) for name, values in initial_state.items()
    }
    for block_no, block in enumerate(blocks):
        rng = np.random.default_rng([7, 1, 0, block_no])
        order, dropout = rng.permutation(len(block.actual)), Dropout(rng)
        features = np.insert(block.features, 28, 1, axis=1)
        one_hot = np.eye(3, dtype=bool)[block.actual]
        for indices in (order[batch] for batch in trainer._batches(len(order))):
            weights = TIER_WEIGHTS[block.actual[indices]]
            backprop = Backpropagation(layers, expected)
            _, gradient = backprop.run(
                features[indices], one_hot[indices], weights / weights.sum(), dropout
            )
            adam_step(expected, gradient, 0.001)

    ((weighted_state, train_metrics, _),) = trainer.train_shard(
        initial_state, 1, 0.001, blocks
    )
    for name, values in expected.items():
        np.testing.assert_array_equal(
            weighted_state[name] / train_metrics["rows"], values
        )
