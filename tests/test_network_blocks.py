"""Tests for the size of the cached blocks read in each training epoch."""

import pickle

from tests.test_models import slope
from tiercraft.ml import network


def test_epoch_reads_train_rows_in_single_precision(spark, monkeypatch):
    serialized_sizes = []
    original_run_epoch = network._run_epoch

    def spy_run_epoch(shards, *args):
        serialized_sizes.append(
            shards.sum(
                lambda blocks: (len(pickle.dumps(tuple(block))) for block in blocks)
            )
        )
        return original_run_epoch(shards, *args)

    monkeypatch.setattr(network, "_run_epoch", spy_run_epoch)
    network.NeuralNetwork(max_epochs=1).fit(
        slope(spark).where("row_id < 1800"), slope(spark).where("row_id >= 1800")
    )
    feature_bytes = 9 * (1_800 * 4 + 200 * 8)
    assert serialized_sizes and all(
        feature_bytes < size < 1.1 * feature_bytes for size in serialized_sizes
    )
