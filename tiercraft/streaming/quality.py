"""Incremental confusion matrix counts for logged models, using labels written once and read with partition pruning."""

from dataclasses import dataclass
from functools import cached_property
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiercraft.functions import metrics
from tiercraft.functions.numeric import round_half_even
from tiercraft.functions.tiers import has_probabilities, argmax_tier
from tiercraft.operators.evaluation import MODEL
from tiercraft.schema import ROW_ID, TIERS

# Broadcast a micro-batch's IDs up to this threshold, so that only matching labels are shuffled.
MAX_BROADCAST_IDS = 1_000_000
# Ranges of consecutive IDs share a partition because a batch of model outputs tends to cover rows of similar age.
_PARTITION_EXPR = f"pmod({ROW_ID} DIV 65536, 4096)"
_COUNT_CONDITIONS = {
    "n_failed": "predicted IS NULL",
    "n_unlabelled": "predicted IS NOT NULL AND actual IS NULL",
    **{
        f"n_{a}_as_{p}": f"actual = {a} AND predicted = {p}"
        for a, p in product(TIERS, TIERS)
    },
}
COUNTS_SCHEMA = ", ".join(
    [f"{MODEL} string", *(f"{name} bigint" for name in _COUNT_CONDITIONS)]
)
QUALITY_SCHEMA = f"{MODEL} string, n_failed long, n_unlabelled long, n_rows long, f1_macro double, accuracy double"


@dataclass
class LabelStore:
    """Label lookup table (``row_id``, ``actual``), written on first use to a new directory partitioned by ID range."""

    labels: DataFrame
    path: str

    @cached_property
    def _stored(self) -> DataFrame:
        partitioned_df = self.labels.withColumn("folder", F.expr(_PARTITION_EXPR))
        partitioned_df.hint("rebalance", "folder").write.partitionBy("folder").parquet(
            self.path
        )
        return partitioned_df.sparkSession.read.schema(partitioned_df.schema).parquet(
            self.path
        )

    def for_rows(self, df: DataFrame) -> DataFrame:
        """Return the labels for ``df``, reading only the relevant partitions. The result may include extra labels."""
        partition_counts = dict(df.groupBy(F.expr(_PARTITION_EXPR)).count().collect())
        pruned_df = self._stored.where(F.col("folder").isin(*partition_counts))
        can_broadcast = sum(partition_counts.values()) <= MAX_BROADCAST_IDS
        return (
            pruned_df.join(F.broadcast(df.select(ROW_ID)), ROW_ID, "left_semi")
            if can_broadcast
            else pruned_df
        )


def update_prediction_counts(
    counts: DataFrame, model_outputs: DataFrame, label_store: LabelStore
) -> DataFrame:
    """Add a batch of new, deduplicated model outputs to each model's running counts."""
    predictions = model_outputs.withColumn(
        "predicted", F.when(has_probabilities(), argmax_tier())
    )
    predictions = predictions.join(label_store.for_rows(model_outputs), ROW_ID, "left")
    increments = predictions.select(
        MODEL,
        *(
            F.expr(f"IF({condition}, 1L, 0L)")
            for condition in _COUNT_CONDITIONS.values()
        ),
    )
    return (
        counts.union(increments)
        .groupBy(MODEL)
        .agg(*(F.sum(name).alias(name) for name in _COUNT_CONDITIONS))
    )


def build_quality_report(counts: DataFrame) -> DataFrame:
    """Compute the metrics in ``QUALITY_SCHEMA`` from each model's prediction counts."""
    scores = metrics.tier_scores(
        F.array(*(F.array(*(f"n_{a}_as_{p}" for p in TIERS)) for a in TIERS))
    )
    return counts.select(
        MODEL,
        "n_failed",
        "n_unlabelled",
        metrics.row_count(scores).alias("n_rows"),
        round_half_even(metrics.macro_mean(scores, "f1_value"), 4).alias("f1_macro"),
        round_half_even(metrics.accuracy(scores), 4).alias("accuracy"),
    )
