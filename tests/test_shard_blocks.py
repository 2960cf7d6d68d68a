"""Tests for splitting a shard into blocks without loading the whole shard into memory."""

import pyarrow as pa
import pytest

from tiercraft.ml import shards


@pytest.mark.parametrize("n_rows, batch_rows", [(0, 3), (23, 3), (20, 5), (23, 12)])
def test_rebatching_yields_blocks_lazily(monkeypatch, n_rows, batch_rows):
    monkeypatch.setattr(shards, "_BLOCK_ROWS", 5)
    row_ids = list(range(n_rows))
    consumed_ids = []
    blocks = []

    def generate_batches():
        for start in range(0, n_rows, batch_rows):
            consumed_ids.extend(row_ids[start : start + batch_rows])
            yield pa.record_batch({"row_id": consumed_ids[start:]})

    for block in shards._rebatch_to_block_size(generate_batches()):
        blocks.append(block["row_id"].to_pylist())
        assert len(consumed_ids) < 5 * len(blocks) + batch_rows
    assert blocks == [row_ids[start : start + 5] for start in range(0, n_rows, 5)]
