"""Trained random forest model."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercraft.ml.base import map_features, with_probabilities
from tiercraft.ml.binning import BinEdges, binned_features, to_bins
from tiercraft.ml.forest.crowns import TOP_TREES_ID
from tiercraft.ml.forest.trees import SubforestSpec, Trees, init_votes
from tiercraft.ml.forest.voting import (
    load_top_trees,
    vote_by_shuffle,
    vote_in_top_trees,
)
from tiercraft.operators.partials import add, reduce_partitions
from tiercraft.schema import TIERS
from tiercraft.session import share
from tiercraft.storage import materialize, read_json, write_json

# Forests up to this size are broadcast. Larger ones are scored by shuffling the rows, with identical results.
MAX_BROADCAST_BYTES = 32 << 20
_TRAVERSALS_PER_BATCH = 500_000


@dataclass(frozen=True)
class ForestModel:
    """Bin edges and a table of serialized ``trees``: per ``batch``, a row for the top trees and one per ``bundle``."""

    edges: BinEdges
    n_trees: int
    parts: DataFrame

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the leaf probabilities averaged over all trees, and the predicted tier."""
        return with_probabilities(
            self.with_votes(df, [SubforestSpec(self.n_trees, math.inf)]),
            F.col("_votes"),
        ).drop("_votes")

    def with_votes(
        self, df: DataFrame, subforests: Sequence[SubforestSpec]
    ) -> DataFrame:
        """Add a ``_votes`` array column with the summed leaf probabilities for each subforest and tier."""
        if self.parts.agg(F.sum("n_bytes")).first()[0] <= MAX_BROADCAST_BYTES:
            return self._vote_by_broadcast(df, subforests)
        keyed_df = materialize(df.withColumn("_key", F.monotonically_increasing_id()))
        votes_df = vote_by_shuffle(
            keyed_df.select("_key", binned_features(self.edges).alias("bins")),
            self.parts,
            subforests,
        )
        return keyed_df.join(votes_df, "_key").drop("_key")

    def feature_importances(self) -> list[float]:
        """Return each feature's row-weighted Gini decrease, normalized per tree and averaged over trees with splits."""
        shape = self.n_trees, len(self.edges)

        def compute_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            return (
                Trees.from_bytes(serialized.as_py()).gains(*shape)
                for batch in batches
                for serialized in batch["trees"]
            )

        normalized_gains = [
            gains / gains.sum()
            for gains in reduce_partitions(self.parts, compute_gains, add)
            if gains.any()
        ]
        return np.mean(normalized_gains or [np.zeros(len(self.edges))], axis=0).tolist()

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model table and metadata to a directory."""
        self.parts.write.mode("overwrite").parquet(f"{path}/parts")
        write_json(
            spark, f"{path}/forest.json", {"edges": self.edges, "n_trees": self.n_trees}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ForestModel":
        """Load a model written by ``save``."""
        return cls(
            **read_json(spark, f"{path}/forest.json"),
            parts=spark.read.parquet(f"{path}/parts"),
        )

    def _vote_by_broadcast(
        self, df: DataFrame, subforests: Sequence[SubforestSpec]
    ) -> DataFrame:
        model_rows = self.parts.toArrow().to_pylist()
        top_trees_by_batch = {
            row["batch"]: load_top_trees(row)
            for row in model_rows
            if row["bundle"] == TOP_TREES_ID
        }
        serialized_subtrees = {
            (row["batch"], row["bundle"]): row["trees"]
            for row in model_rows
            if row["bundle"] != TOP_TREES_ID
        }
        shared = share(
            df.sparkSession,
            (
                top_trees_by_batch,
                {
                    key: Trees.from_bytes(data)
                    for key, data in serialized_subtrees.items()
                },
            ),
        )
        edges, n_trees = self.edges, self.n_trees

        def compute_votes(bins: np.ndarray) -> np.ndarray:
            (tree_batches, subtrees), votes = shared.value, init_votes(
                len(bins), subforests
            )
            for batch_id, (top_trees, bundles) in tree_batches.items():
                for bundle_id, row, roots in vote_in_top_trees(
                    top_trees,
                    bundles,
                    range(len(top_trees.tree_no)),
                    bins,
                    subforests,
                    votes,
                ):
                    subtrees[batch_id, bundle_id].vote(
                        roots, row, bins, subforests, votes
                    )
            return votes

        def compute_votes_in_batches(features: np.ndarray) -> np.ndarray:
            return np.concatenate(
                [
                    compute_votes(to_bins(edges, features[row_slice]))
                    for row_slice in _batch_slices(len(features), n_trees)
                ]
            )

        return df.withColumn("_votes", map_features(compute_votes_in_batches))


def _batch_slices(n_rows: int, n_trees: int) -> Iterator[slice]:
    batch_size = max(_TRAVERSALS_PER_BATCH // n_trees, 1)
    return (slice(start, start + batch_size) for start in range(0, n_rows, batch_size))
