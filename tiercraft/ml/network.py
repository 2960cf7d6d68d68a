"""Data-parallel training of the neural classifiers.

MLlib's perceptron does not support ReLU, dropout, batch normalisation or class weights. Here each shard runs
mini-batch Adam locally for one epoch, and the results are averaged, weighted by row count (McMahan et al., 2017).
Each epoch is a single pass over the data that also validates the previous epoch's weights.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tiercraft.ml.base import feature_count, map_features, with_probabilities
from tiercraft.ml.layers import (
    Backpropagation,
    Layers,
    adam_step,
    aligned,
    add_bias_column,
)
from tiercraft.ml.shards import (
    VALIDATION_FOLD,
    Block,
    Sharding,
    Shards,
    sharded,
    union_with_validation,
)
from tiercraft.operators.partials import add, enable_memory_reuse
from tiercraft.operators.sampling import stratified_split
from tiercraft.schema import SEED, TIERS
from tiercraft.session import create_local_dataframe
from tiercraft.storage import read_json, write_json

# Minimum relative decrease in validation loss that ends a plateau.
_PLATEAU_MIN_DELTA = 1e-4


class EpochMetrics(NamedTuple):
    """Metrics for one epoch. Training metrics are collected during training, with dropout enabled."""

    epoch_no: int
    train_loss: float
    val_loss: float
    train_accuracy: float
    val_accuracy: float
    learning_rate: float


@dataclass(frozen=True)
class NetworkModel:
    """A fitted network with the weights from its best epoch."""

    layers: Layers
    state: dict[str, np.ndarray]
    history: list[EpochMetrics]
    best_epoch: int

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the tier probabilities and the predicted tier."""
        layers, state = self.layers, self.state
        return with_probabilities(
            rows, map_features(lambda x: np.exp(layers.log_probabilities(state, x)))
        )

    def history_report(self, spark: SparkSession) -> DataFrame:
        """Return the training history, with ``is_best`` marking the epoch whose weights were kept."""
        metrics_schema = ", ".join(
            f"{name} double" for name in EpochMetrics._fields[1:]
        )
        rows = [(*epoch, epoch.epoch_no == self.best_epoch) for epoch in self.history]
        return create_local_dataframe(
            spark, rows, f"epoch_no int, {metrics_schema}, is_best boolean"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory."""
        state = {name: values.tolist() for name, values in self.state.items()}
        write_json(spark, f"{path}/network.json", {**vars(self), "state": state})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NetworkModel":
        """Load a model written by ``save``."""
        stored = read_json(spark, f"{path}/network.json")
        state = {name: np.array(values) for name, values in stored["state"].items()}
        return cls(
            Layers(*stored["layers"]),
            state,
            [EpochMetrics(*e) for e in stored["history"]],
            stored["best_epoch"],
        )


@dataclass(frozen=True)
class NeuralNetwork:
    """Neural network estimator. The default hyperparameters define the regularised classifier.

    The learning rate halves after ``plateau_epochs`` without a significant drop in validation loss. Training stops
    early after ``patience`` epochs without improvement in ``stop_on``: validation ``loss`` or ``accuracy``.
    ``sharding`` sets how many replicas train in parallel and, like the seed, affects the fitted model.
    """

    hidden: tuple[int, ...] = (128, 64)
    batch_norm: bool = True
    dropout: tuple[float, ...] = (0.3, 0.2)
    balance_tiers: bool = True
    max_epochs: int = 100
    batch_size: int = 64
    learning_rate: float = 0.001
    plateau_epochs: int | None = 8
    patience: int = 15
    stop_on: str = "loss"
    sharding: Sharding = Sharding(usual=4, fewest_rows=1)
    seed: int = SEED

    def __post_init__(self) -> None:
        if len(self.dropout) != len(self.hidden):
            raise ValueError("dropout needs one rate for each hidden layer")

    def fit(
        self, examples: DataFrame, validation: DataFrame | None = None
    ) -> NetworkModel:
        """Fit the network. If ``validation`` is omitted, hold out a stratified 10% of the examples."""
        if validation is None:
            split_df = stratified_split(
                examples, {"part": {"fit": 90, "held_out": 10}}, "actual", self.seed
            )
            examples = split_df.where("part = 'fit'")
            validation = split_df.where("part = 'held_out'")
        layers = Layers(
            (feature_count(examples), *self.hidden, len(TIERS)),
            self.batch_norm,
            self.dropout,
        )
        with sharded(
            union_with_validation(examples, validation), self.sharding
        ) as shards:
            return self._train(shards, layers)

    def _train(self, shards: Shards, layers: Layers) -> NetworkModel:
        counts = shards.tier_counts()
        shards.update(_split_off_validation)
        tier_weights = (
            counts.sum() / np.maximum(counts, 1)
            if self.balance_tiers
            else np.ones(len(TIERS))
        )
        trainer = _Trainer(
            layers, tier_weights.astype(np.float32), self.batch_size, self.seed
        )
        scheduler = PlateauScheduler(
            self.learning_rate, self.plateau_epochs, self.stop_on
        )

        initial_state = layers.initial_state(np.random.default_rng(self.seed))
        current = best = _run_epoch(
            shards, trainer, initial_state, 1, scheduler.learning_rate
        )
        for epoch_no in range(1, self.max_epochs + 1):
            # Train the next epoch while validating this one, unless the result could stop training or change the rate.
            lr = scheduler.learning_rate
            may_stop = (
                epoch_no == self.max_epochs
                or epoch_no > 1
                and epoch_no - scheduler.best_epoch >= self.patience
            )
            validate_only = may_stop or scheduler.may_halve
            next_result = _run_epoch(
                shards,
                trainer,
                current.state,
                epoch_no + 1,
                None if validate_only else lr,
            )
            (loss, accuracy), (val_loss, val_accuracy) = (
                current.train,
                next_result.validation or current.train,
            )
            scheduler.record(
                EpochMetrics(epoch_no, loss, val_loss, accuracy, val_accuracy, lr)
            )
            if scheduler.best_epoch == epoch_no:
                best = current
            elif epoch_no - scheduler.best_epoch >= self.patience:
                break
            if validate_only and epoch_no < self.max_epochs:
                next_result = _run_epoch(
                    shards,
                    trainer,
                    current.state,
                    epoch_no + 1,
                    scheduler.learning_rate,
                )
            current = next_result
        inference_state = {name: best.state[name] for name in ("weights", "norms")}
        return NetworkModel(
            layers, inference_state, scheduler.history, scheduler.best_epoch
        )


# The unregularised network used in the ensemble.
PLAIN_NETWORK = NeuralNetwork(
    batch_norm=False,
    dropout=(0.0, 0.0),
    balance_tiers=False,
    max_epochs=200,
    plateau_epochs=None,
    patience=10,
    stop_on="accuracy",
)


@dataclass
class PlateauScheduler:
    """Tracks the best epoch and halves the learning rate when validation loss plateaus."""

    learning_rate: float
    plateau_epochs: int | None
    stop_on: str
    history: list[EpochMetrics] = field(default_factory=list)
    plateau_loss: float = math.inf
    plateau_length: int = 0

    @property
    def best_epoch(self) -> int:
        """Number of the first epoch with the best validation metric."""
        sort_key = {
            "loss": lambda e: e.val_loss,
            "accuracy": lambda e: -e.val_accuracy,
        }[self.stop_on]
        return min(self.history, key=sort_key).epoch_no

    @property
    def may_halve(self) -> bool:
        """Whether one more epoch without improvement would halve the learning rate."""
        return self.plateau_length + 1 == self.plateau_epochs

    def record(self, metrics: EpochMetrics) -> None:
        """Record a completed epoch's metrics and reduce the learning rate if needed."""
        self.history.append(metrics)
        self.plateau_length += 1
        if metrics.val_loss < self.plateau_loss * (1 - _PLATEAU_MIN_DELTA):
            self.plateau_loss, self.plateau_length = metrics.val_loss, 0
        elif self.plateau_length == self.plateau_epochs:
            self.learning_rate, self.plateau_length = self.learning_rate / 2, 0


class _EpochResult(NamedTuple):
    """The state after a pass, with (loss, accuracy) pairs. Validation metrics are for the state before the pass."""

    state: dict[str, np.ndarray]
    train: tuple[float, float]
    validation: tuple[float, float] | None


class _Trainer(NamedTuple):
    """Configuration and logic for running one epoch on a shard."""

    layers: Layers
    tier_weights: np.ndarray
    batch_size: int
    seed: int

    def train_shard(
        self,
        start: dict,
        epoch_no: int,
        learning_rate: float | None,
        blocks: Iterator[Block],
    ) -> Iterator:
        """Yield the shard's updated state weighted by its training row count, plus training and validation totals.

        ``blocks`` must come from ``_split_off_validation``. If ``learning_rate`` is None, only validation runs.
        """
        enable_memory_reuse()
        state = {
            name: aligned(values.astype(np.float32)) for name, values in start.items()
        }
        backprop = Backpropagation(self.layers, state)
        buffers = [aligned(state["weights"]) for _ in range(2)]
        train_totals = val_totals = {"loss": 0.0, "weight": 0.0, "right": 0, "rows": 0}
        for block_no, block in enumerate(blocks):
            rng = np.random.default_rng([self.seed, epoch_no, block.shard_no, block_no])
            val_features, val_actual = block.state
            val_totals = add(
                val_totals,
                self._tally(
                    self.layers.log_probabilities(start, val_features), val_actual
                ),
            )
            order = rng.permutation(0 if learning_rate is None else len(block.actual))
            features = add_bias_column(block.features.take(order, axis=0))
            actual = block.actual[order]
            weights, one_hot = self.tier_weights[actual], np.equal.outer(
                TIERS, actual
            ).T.astype(np.float32)
            log_probs, batches = np.empty_like(one_hot), self._batches(len(order))
            batch_weights = [weights[batch] / weights[batch].sum() for batch in batches]
            dropout = self.layers.dropout_for(list(map(len, batch_weights)), rng)
            for batch, sample_weights in zip(batches, batch_weights):
                log_probs[batch], gradient = backprop.run(
                    features[batch], one_hot[batch], sample_weights, dropout
                )
                adam_step(state, gradient, learning_rate, buffers)
            train_totals = add(train_totals, self._tally(log_probs, actual, batches))
        yield {
            name: values.astype(float) * train_totals["rows"]
            for name, values in state.items()
        }, train_totals, val_totals

    def _batches(self, n_rows: int) -> list[slice]:
        """Return batch slices of nearly equal size, since a tiny final batch would destabilise batch normalisation."""
        n_batches = math.ceil(n_rows / self.batch_size)
        size, remainder = divmod(n_rows, max(n_batches, 1))
        return [
            slice(*bounds)
            for bounds in pairwise(
                i * size + min(i, remainder) for i in range(n_batches + 1)
            )
        ]

    def _tally(
        self,
        log_probs: np.ndarray,
        actual: np.ndarray,
        batches: Sequence[slice] = (slice(None),),
    ) -> dict:
        weights = self.tier_weights[actual]
        losses = -log_probs[np.arange(len(actual)), actual]
        return {
            "loss": sum(float(losses[batch] @ weights[batch]) for batch in batches),
            "weight": sum(float(weights[batch].sum()) for batch in batches),
            "right": int((log_probs.argmax(axis=1) == actual).sum()),
            "rows": len(actual),
        }


def _split_off_validation(block: Block) -> Block:
    """Move validation rows into ``state``, cast training features to float32 and drop unused fields."""
    is_val = block.fold_no == VALIDATION_FOLD
    actual = block.actual.astype(np.uint8)
    train = block.features[~is_val].astype(np.float32)
    validation = (block.features[is_val], actual[is_val])
    return block._replace(
        features=train,
        actual=actual[~is_val],
        row_id=None,
        fold_no=None,
        state=validation,
    )


def _run_epoch(
    shards: Shards,
    trainer: _Trainer,
    start: dict,
    epoch_no: int,
    learning_rate: float | None,
) -> _EpochResult:
    state_sums, train_totals, val_totals = shards.sum(
        partial(trainer.train_shard, start, epoch_no, learning_rate)
    )
    state = (
        start
        if learning_rate is None
        else {name: total / train_totals["rows"] for name, total in state_sums.items()}
    )
    return _EpochResult(
        state,
        _mean_loss_and_accuracy(train_totals),
        _mean_loss_and_accuracy(val_totals),
    )


def _mean_loss_and_accuracy(totals: dict) -> tuple[float, float] | None:
    return (
        (totals["loss"] / totals["weight"], totals["right"] / totals["rows"])
        if totals["rows"]
        else None
    )
