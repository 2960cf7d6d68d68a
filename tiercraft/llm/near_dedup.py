"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with identical shingle sets are first deduplicated to one representative. MinHash LSH assigns representatives
to buckets, and each bucket generates candidate pairs as a star graph: its most central member is paired with every
other, so a bucket of n members costs n - 1 comparisons. Pairs are verified against the full shingle sets, and the
verified edges are merged into connected components.

A star graph can miss two members that are similar to each other but not to its centre, so buckets that still span
several components are searched further. An exact bound first prunes members with too little overlap with other
components, such as pages that only share boilerplate. The rest become centres in turn until every bucket is resolved,
and a second exact bound prunes most of their candidate pairs before the full comparison. Before each round, skewed
buckets are split by their members' rarest shingles. No bucket is capped or skipped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercraft.llm.arrays import split_batches, to_binary, to_lists
from tiercraft.llm.components import connected_components
from tiercraft.llm.crowded_buckets import compute_bucket_stats, split_skewed_buckets
from tiercraft.llm.frames import (
    broadcast_if_small,
    prepare_corpus,
    is_small,
    join_skewed,
    filter_by_doc_ids,
    skew_aware_lookup,
    salted_join,
)
from tiercraft.llm.minhash import PARITY_WORDS, ShingleSets
from tiercraft.operators.partials import from_matrix
from tiercraft.storage import Scratch, materialize, prompt_shuffle_cleanup

# Approximate factor by which the number of centres sampled per bucket grows each round.
_CENTRE_GROWTH = 64
# Below this many pairs, pruning them directly is faster than launching the stages that split skewed buckets.
_LEAST_CROWD_PAIRS = 5_000_000
_MULTI_COMPONENT_EXPR = "min(component) < max(component) AS divided"


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold, shingle width and LSH banding parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability ``(1 - s ** band_bins) ** bands``. With the defaults,
    that is 2e-5 at the threshold and 1e-7 at 0.8.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 40
    band_bins: int = 5

    def reached(self, overlap: Column, left_size: Column, right_size: Column) -> Column:
        """Return whether two sets sharing ``overlap`` shingles meet the Jaccard threshold."""
        return (100 + self.percent) * overlap.cast("long") >= self.percent * (
            left_size + right_size
        )

    def sketch(self, texts: DataFrame) -> DataFrame:
        """Compute each document's shingle count, shingle set digest and LSH buckets."""

        def sketch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                sets = ShingleSets.of(batch["text"], self.shingle_words)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_shingles": sets.sizes,
                        "digest": to_binary(
                            sets.digests().ravel(), 2 * np.arange(len(batch) + 1)
                        ),
                        "buckets": from_matrix(
                            sets.buckets(self.bands, self.band_bins).view(np.int64)
                        ),
                    }
                )

        return texts.mapInArrow(
            sketch_batches,
            "doc_id long, n_shingles long, digest binary, buckets array<long>",
        )

    def full_sets(self, texts: DataFrame) -> DataFrame:
        """Compute each document's shingle hashes and parity bitmap."""

        def shingle_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                sets = ShingleSets.of(batch["text"], self.shingle_words)
                shingles = to_lists(sets.hashes, sets.offsets)
                parity = from_matrix(sets.parities().view(np.int64))
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "shingles": shingles, "parity": parity}
                )

        return texts.mapInArrow(
            shingle_batches, "doc_id long, shingles array<long>, parity array<long>"
        )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicate documents and flag one per cluster to keep.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``kept``.
    Null, empty and blank texts have no shingles and never match. Long texts are not truncated, the threshold is
    inclusive, and duplicate rows count as one document.
    """
    texts = prepare_corpus(docs)
    with Scratch() as scratch, prompt_shuffle_cleanup(docs.sparkSession):
        sketches = scratch.store(similarity.sketch(texts))
        nonempty = sketches.where("n_shingles > 0")
        digest_groups = nonempty.groupBy("digest").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("copies")
        )
        digest_groups = scratch.store(digest_groups)
        representatives = filter_by_doc_ids(
            nonempty, digest_groups.selectExpr("node AS doc_id")
        )
        components = _LinkSearch(similarity, scratch).components(representatives, texts)

        labels = digest_groups.join(broadcast_if_small(components), "node", "left")
        labelled = skew_aware_lookup(
            nonempty, scratch.store(labels), "digest", "copies"
        )
        result = labelled.select(
            "doc_id", "n_shingles", F.coalesce("parent", "node").alias("component_id")
        )
        result = result.union(
            sketches.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id")
        )
        return materialize(
            result.withColumn("kept", F.col("doc_id") == F.col("component_id"))
        )


@dataclass(frozen=True)
class _LinkSearch:
    """Builds connected components from LSH buckets. ``members`` has one row per ``bucket`` and ``doc_id``."""

    similarity: SimilarityConfig
    scratch: Scratch

    def components(self, sketches: DataFrame, texts: DataFrame) -> DataFrame:
        store = self.scratch.store
        banded = sketches.select(
            "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
        )
        members = store(
            skew_aware_lookup(
                banded,
                store(banded.groupBy("bucket").count().where("count > 1")),
                "bucket",
                "count",
            )
        )
        # Score centrality by bucket collisions: an original collides with more of its variants than any variant does.
        centrality = store(
            members.groupBy("doc_id").agg(F.sum("count").alias("company"))
        )
        sets = store(self.similarity.full_sets(filter_by_doc_ids(texts, centrality)))

        centre = F.max(F.struct("company", "doc_id", "n_shingles")).alias("centre")
        pairs = self._with_summary(
            members.join(broadcast_if_small(centrality), "doc_id"), centre
        )
        pairs = pairs.where("doc_id != centre.doc_id")
        components = connected_components(self._confirmed(pairs, sets), self.scratch)
        pending = self._promising(
            self._unsettled(pairs.select("bucket", "doc_id", "n_shingles"), components),
            sets,
        )
        for round_no in count(1):
            pending = self._unsettled(pending, components)
            if pending.isEmpty():
                return components
            pairs, pending = self._further_stars(
                self._uncrowded(pending, sets), float(_CENTRE_GROWTH**round_no)
            )
            components = connected_components(
                components.union(self._confirmed(pairs, sets)), self.scratch
            )

    def _with_summary(
        self, members: DataFrame, *aggs: Column, having: str = "true"
    ) -> DataFrame:
        """Join per-bucket aggregates onto ``members``, keeping only the buckets that satisfy ``having``."""
        buckets = (
            members.groupBy("bucket")
            .agg(F.count("*").alias("n_members"), *aggs)
            .where(having)
        )
        return skew_aware_lookup(
            members, self.scratch.store(buckets), "bucket", "n_members"
        ).drop("n_members")

    def _confirmed(self, candidates: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the distinct (member, ``centre``) pairs whose full shingle sets meet the Jaccard threshold."""
        sizes = F.col("n_shingles"), F.col("centre.n_shingles")
        ids = F.col("doc_id"), F.col("centre.doc_id")
        pairs = candidates.where(self.similarity.reached(F.least(*sizes), *sizes))
        pairs = self.scratch.store(
            pairs.select(
                F.least(*ids).alias("a"), F.greatest(*ids).alias("b")
            ).distinct()
        )
        can_broadcast = is_small(pairs)

        def join_shingles(side: str) -> DataFrame:
            df = sets["doc_id", "shingles"].toDF(side, f"{side}_set")
            return (
                df.join(F.broadcast(pairs), side)
                if can_broadcast
                else salted_join(pairs, df, side, self.scratch)
            )

        sizes = (F.size(f"{side}_set").cast("long") for side in "ab")
        is_similar = self.similarity.reached(
            F.size(F.array_intersect("a_set", "b_set")), *sizes
        )
        # Use the pair as the join key so that a high-degree centre's comparisons are spread across all tasks.
        return (
            join_shingles("a")
            .join(join_shingles("b").hint("merge"), ["a", "b"])
            .where(is_similar)
            .select("a", "b")
        )

    def _unsettled(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Return the members of buckets that span several components, each labelled with its ``component``."""
        labelled = members.join(
            broadcast_if_small(components.toDF("doc_id", "parent")), "doc_id", "left"
        )
        labelled = labelled.withColumn("component", F.nvl("parent", "doc_id")).drop(
            "parent", "smallest"
        )
        aggs = F.expr(_MULTI_COMPONENT_EXPR), F.min("n_shingles").alias("smallest")
        return self.scratch.store(
            self._with_summary(labelled, *aggs, having="divided").drop("divided")
        )

    def _promising(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Keep the members that can still match, given ``reach``: their shingle count shared with other components."""
        documents = broadcast_if_small(
            self.scratch.store(members.select("doc_id", "component").distinct())
        )
        shingles = sets.join(documents, "doc_id").select(
            "doc_id", "component", F.explode("shingles").alias("shingle")
        )
        shingle_stats = shingles.groupBy("shingle").agg(
            F.count("*").alias("n"), F.expr(_MULTI_COMPONENT_EXPR)
        )
        shared = skew_aware_lookup(
            shingles, self.scratch.store(shingle_stats.where("divided")), "shingle", "n"
        )
        bounds = (
            shared.groupBy("doc_id")
            .agg(F.count("*").alias("reach"))
            .join(sets.drop("shingles"), "doc_id")
        )
        can_match = self.similarity.reached(
            F.col("reach"), F.col("n_shingles"), F.greatest("reach", "smallest")
        )
        return members.join(self.scratch.store(bounds), "doc_id").where(can_match)

    def _uncrowded(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Rebucket the members of skewed buckets by their rarest shingles, if that reduces the number of pairs.

        The new buckets cover every match among the rebucketed documents, so an original bucket is kept only if it
        also contains other documents.
        """
        hot_buckets = compute_bucket_stats(members).where(
            F.col("n_pairs") > _CENTRE_GROWTH * F.col("n_members")
        )
        n_pairs = hot_buckets.agg(F.zeroifnull(F.sum("n_pairs"))).first()[0]
        percent = self.similarity.percent
        if n_pairs < _LEAST_CROWD_PAIRS:
            return members
        ids = skew_aware_lookup(
            members, self.scratch.store(hot_buckets), "bucket", "n_members"
        ).selectExpr("doc_id", "1 AS in_crowd")
        flagged = self.scratch.store(members.join(ids.distinct(), "doc_id", "left"))
        skewed = flagged.where("in_crowd = 1").groupBy(
            "doc_id", "component", "n_shingles", "reach", "parity"
        )
        skewed = self.scratch.store(skewed.agg(F.min("smallest").alias("smallest")))
        min_overlap = f"greatest({percent} * (n_shingles + smallest) DIV {100 + percent}, {percent} * n_shingles DIV 100)"
        shingled = skewed.withColumn("needed", F.expr(min_overlap)).join(
            sets["doc_id", "shingles"].hint("merge"), "doc_id"
        )
        rebucketed = split_skewed_buckets(self.scratch.store(shingled), self.scratch)
        if (
            compute_bucket_stats(rebucketed)
            .agg(F.zeroifnull(F.sum("n_pairs")))
            .first()[0]
            >= n_pairs
        ):
            return members
        retained = self._with_summary(
            flagged, F.count("in_crowd").alias("n_moved"), having="n_moved < n_members"
        )
        return self.scratch.store(
            retained[members.columns].unionByName(
                rebucketed.join(skewed, ["doc_id", "component"])
            )
        )

    def _further_stars(
        self, members: DataFrame, n_centres: float
    ) -> tuple[DataFrame, DataFrame]:
        """Sample about ``n_centres`` centres per bucket from outside its largest component.

        Returns their candidate pairs and the members that were not sampled.
        """
        component_sizes = members.groupBy("bucket", "component").count()
        largest = F.max(F.struct("count", "component")).alias("largest")
        buckets = self.scratch.store(
            component_sizes.groupBy("bucket").agg(
                largest, F.sum("count").alias("n_members")
            )
        )
        rand = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53
        is_centre = F.expr("component != largest.component") & (
            rand * F.expr("n_members - largest.count") < n_centres
        )
        members = self.scratch.store(
            skew_aware_lookup(members, buckets, "bucket", "n_members").withColumn(
                "chosen", is_centre
            )
        )

        centre = F.struct("doc_id", "n_shingles", "reach", "parity", "component").alias(
            "centre"
        )
        pairs = join_skewed(
            members,
            members.where("chosen").select("bucket", centre),
            "bucket",
            self.scratch,
        )
        hamming_expr = " + ".join(
            f"bit_count(parity[{i}] ^ centre.parity[{i}])" for i in range(PARITY_WORDS)
        )
        max_overlap = F.expr(
            f"least(reach, centre.reach, (n_shingles + centre.n_shingles - ({hamming_expr})) DIV 2)"
        )
        can_match = self.similarity.reached(
            max_overlap, F.col("n_shingles"), F.col("centre.n_shingles")
        )
        remaining = members.where("NOT chosen").drop("largest", "n_members", "chosen")
        return (
            pairs.where(F.expr("component != centre.component") & can_match),
            remaining,
        )
