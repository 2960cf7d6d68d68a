"""Store a recurrent language model's weights as a table of blocks, so that no single process holds them all.

A block is a contiguous range of rows. Block 0 holds the shared weights; the others hold one row per embedding or fork
(internal softmax node). Each shard receives only the rows its tokens use and returns their deltas. Both are sent as
*payloads*: a ``shard``, a ``block``, the selected ``rows`` and their ``values``. Weights are float16, and deltas are
quantised to int8 with a per-row scale. A block is not stored until a shard updates it, because its initial values can
be derived from its ID.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tiercraft.llm.arrays import (
    concat_binary,
    lengths_to_offsets,
    run_start_mask,
    to_binary,
)
from tiercraft.llm.gru import (
    PER_TOKEN_WEIGHTS,
    Gru,
    Weights,
    init_shared_weights,
    init_token_weights,
)
from tiercraft.llm.token_grid import TokenGrid

BLOCK_SCHEMA = "block long, weights binary"
_BLOCK_ROWS = 4096
_PAYLOAD_SCHEMA = "shard long, block long, rows binary, values binary"


@dataclass(frozen=True)
class Layout:
    """The mapping from model weights to block rows, and their initial values."""

    grid: TokenGrid
    hidden: int
    seed: int
    common: Weights

    @classmethod
    def of(cls, grid: TokenGrid, hidden: int, seed: int) -> "Layout":
        """Create the layout of an untrained network for this vocabulary."""
        return cls(grid, hidden, seed, init_shared_weights(grid, hidden, seed))

    @property
    def _common_offsets(self) -> np.ndarray:
        return lengths_to_offsets(
            [values.size // values.shape[-1] for values in self.common.values()]
        )

    @property
    def _change_type(self) -> np.dtype:
        return np.dtype([("scale", np.float32), ("steps", np.int8, self.hidden + 1)])

    def first_values(self, block: int) -> np.ndarray:
        """Return a block's initial weights. Block 0 is shared; later blocks alternate between embeddings and forks."""
        if block == 0:
            return np.vstack([self._as_rows(values) for values in self.common.values()])
        ids = (block - 1) // 2 * _BLOCK_ROWS + np.arange(_BLOCK_ROWS)
        name = PER_TOKEN_WEIGHTS[(block - 1) % 2]
        ids = ids[ids < self.grid.n_tokens]
        return self._as_rows(
            init_token_weights(name, self.grid, ids, self.hidden, self.seed)
        )

    def requests(self, tokens: np.ndarray) -> dict[str, pa.Array]:
        """Return the ``rows`` the tokens need from each ``block``. Tokens must be distinct and sorted ascending."""
        blocks = [np.zeros(self._common_offsets[-1], np.int64)]
        rows = [np.arange(self._common_offsets[-1])]
        for kind, ids in enumerate((tokens, self.grid.trees_of(tokens)[1])):
            blocks.append(ids // _BLOCK_ROWS * 2 + kind + 1)
            rows.append(ids % _BLOCK_ROWS)
        blocks = np.concatenate(blocks)
        rows = np.concatenate(rows).astype(np.uint16)
        starts = np.flatnonzero(run_start_mask(blocks))
        return {
            "block": pa.array(blocks[starts]),
            "rows": to_binary(rows, np.append(starts, len(rows))),
        }

    def network(self, tokens: np.ndarray, payloads: pa.Table) -> Gru:
        """Build the subnetwork for the tokens from the payloads for their ``requests``. Tokens are reindexed from 0."""
        shared, *per_token = (
            self._values(group["values"]).astype(np.float32)
            for group in _split_by_weight_type(payloads)
        )
        weights = dict(zip(PER_TOKEN_WEIGHTS, per_token))
        for (name, initial), rows in zip(
            self.common.items(), np.split(shared, self._common_offsets[1:-1])
        ):
            weights[name] = np.ascontiguousarray(rows[:, : initial.shape[-1]]).reshape(
                initial.shape
            )
        weights["embedding"] = np.ascontiguousarray(weights["embedding"][:, :-1])
        return Gru(weights, self.grid.trees_of(tokens)[0])

    def changes(
        self, network: Gru, payloads: pa.Table
    ) -> Iterator[tuple[int, bytes, bytes]]:
        """Yield the block ID, row indices and quantised weight deltas for each payload the network was built from."""
        shared = np.vstack(
            [self._as_rows(network.weights[name]) for name in self.common]
        )
        for group, trained in zip(
            _split_by_weight_type(payloads),
            (shared, *(network.weights[name] for name in PER_TOKEN_WEIGHTS)),
        ):
            for i in range(len(group)):
                original = self._values(group["values"][i : i + 1])
                delta = self._as_rows(trained[: len(original)]) - original
                trained = trained[len(original) :]
                packed = np.empty(len(delta), self._change_type)
                packed["scale"] = (
                    np.sqrt(np.einsum("ij,ij->i", delta, delta)) / 127 + 1e-12
                )
                packed["steps"] = np.rint(delta / packed["scale"][:, None])
                yield group["block"][i].as_py(), group["rows"][
                    i
                ].as_py(), packed.tobytes()

    def serve(self, requests: DataFrame, blocks: DataFrame) -> DataFrame:
        """Return payloads with the weight rows that each ``shard`` requested."""

        def fetch_rows(block_requests: pa.Table, stored: pa.Table) -> pa.Table:
            values = self._current(block_requests, stored).astype(np.float16)
            selected = [
                values.take(np.frombuffer(rows, np.uint16), 0).tobytes()
                for rows in block_requests["rows"].to_pylist()
            ]
            return block_requests.append_column(
                "values", pa.array(selected, pa.binary())
            )

        requests_by_block = requests.select("shard", "block", "rows").groupBy("block")
        return requests_by_block.cogroup(blocks.groupBy("block")).applyInArrow(
            fetch_rows, _PAYLOAD_SCHEMA
        )

    def averaged(self, deltas: DataFrame, blocks: DataFrame) -> DataFrame:
        """Update each block row by the mean delta of the shards that used it, weighted by ``n_tokens``."""

        def apply_deltas(payloads: pa.Table, stored: pa.Table) -> pa.Table:
            values = self._current(payloads, stored).astype(np.float32)
            payloads = payloads.sort_by("shard")
            sums = np.zeros_like(values)
            n_tokens = np.zeros((len(values), 1), np.float32)
            for i, weight in enumerate(
                payloads["n_tokens"].to_numpy().astype(np.float32)
            ):
                payload = payloads[i : i + 1]
                rows = concat_binary(payload["rows"], np.uint16)
                delta = concat_binary(payload["values"], self._change_type)
                sums[rows] = (
                    sums.take(rows, 0)
                    + (weight * delta["scale"])[:, None] * delta["steps"]
                )
                n_tokens[rows] += weight
            updated = (values + sums / np.maximum(n_tokens, 1)).astype(np.float16)
            return pa.table(
                {
                    "block": (payloads or stored)["block"][:1],
                    "weights": [updated.tobytes()],
                }
            )

        return (
            deltas.groupBy("block")
            .cogroup(blocks.groupBy("block"))
            .applyInArrow(apply_deltas, BLOCK_SCHEMA)
        )

    def _current(self, payloads: pa.Table, stored: pa.Table) -> np.ndarray:
        return (
            self._values(stored["weights"])
            if stored
            else self.first_values(payloads["block"][0].as_py())
        )

    def _values(self, packed: pa.ChunkedArray) -> np.ndarray:
        return concat_binary(packed, np.float16).reshape(-1, self.hidden + 1)

    def _as_rows(self, values: np.ndarray) -> np.ndarray:
        return np.pad(
            values.reshape(-1, values.shape[-1]),
            ((0, 0), (0, self.hidden + 1 - values.shape[-1])),
        )


def _split_by_weight_type(payloads: pa.Table) -> Iterator[pa.Table]:
    """Yield the payloads for shared weights, embeddings and forks, each sorted by block."""
    blocks = payloads["block"].to_numpy()
    order = np.argsort(blocks)
    kinds = np.where(blocks > 0, 2 - blocks % 2, 0)
    for kind in range(3):
        yield pa.concat_tables(
            [payloads[:0], *(payloads[i : i + 1] for i in order[kinds[order] == kind])]
        )
