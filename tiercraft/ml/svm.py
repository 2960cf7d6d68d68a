"""An RBF-kernel support vector classifier whose training time is linear in the number of rows.

The kernel uses a Nystroem approximation with a fixed number of landmarks (Williams and Seeger, 2001). One-vs-one
soft-margin classifiers are solved in the primal, over all rows, with a smoothed hinge loss (Chapelle, 2007).
Tasks only aggregate losses and gradients, and all configurations and folds of a search share each pass over the data.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations, product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercraft.functions.tiers import argmax_tier
from tiercraft.ml.base import map_features
from tiercraft.ml.optimize import minimise
from tiercraft.ml.shards import Block, Sharding, Shards, sharded
from tiercraft.operators.sampling import seeded_sample
from tiercraft.schema import SEED, TIERS
from tiercraft.session import CachedPickle
from tiercraft.storage import read_json, write_json

# Sentinel fold number that matches no row, used to train on the full dataset.
NO_FOLD = -1
# PAIRWISE_SIGNS[tier, pair]: one-vs-one label, +1 or -1 for the two tiers of a pair and 0 for the excluded tier.
PAIRWISE_SIGNS = np.array(
    [[(tier == a) - (tier == b) for a, b in combinations(TIERS, 2)] for tier in TIERS],
    float,
)
# Width of the quadratic region of the smoothed hinge loss.
_SMOOTHING = 0.5
# The intercept is the weight of a constant feature with this value, so it is effectively unregularised.
_INTERCEPT_SCALE = 100.0
_TOLERANCE = 1e-4
# Small enough for a batch's kernel values to stay in the CPU cache.
_ROWS_PER_BATCH = 192
# The per-row cost of a pass is high, so shards are kept small to balance the load across cores.
_SHARDING = Sharding(most_rows=125_000)


class Machine(NamedTuple):
    """Kernel parameters and coefficients: one row per landmark plus an intercept row, and one column per tier pair."""

    landmarks: np.ndarray
    gamma: float
    coefficients: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return each tier's minimum one-vs-one margin, which is positive only if it wins both comparisons."""
        rows = _augment_features(features)
        marks = self.gamma * _marks(self.landmarks)
        scores = np.concatenate(
            [
                _similarity(batch, marks) @ self.coefficients
                for batch in _split_into_batches(rows)
            ]
        ).T
        return np.column_stack(
            [
                (scores[signs != 0] * signs[signs != 0, None]).min(axis=0)
                for signs in PAIRWISE_SIGNS
            ]
        )

    def to_json(self) -> list:
        """Serialise the parameters to JSON-compatible lists."""
        return [self.landmarks.tolist(), self.gamma, self.coefficients.tolist()]

    @classmethod
    def from_json(cls, data: list) -> "Machine":
        """Deserialise the output of ``to_json``."""
        return cls(np.array(data[0]), data[1], np.array(data[2]))


@dataclass(frozen=True)
class SvmModel:
    """A fitted ``KernelSvm``. Predictions are based on margins, not probabilities."""

    machine: Machine

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the predicted tier."""
        predicted = argmax_tier([F.expr(f"_margins[{tier}]") for tier in TIERS])
        scored = rows.withColumn("_margins", map_features(self.machine.margins))
        return scored.withColumn("predicted", predicted).drop("_margins")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory."""
        write_json(spark, f"{path}/machine.json", self.machine.to_json())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SvmModel":
        """Load a model written by ``save``."""
        return cls(Machine.from_json(read_json(spark, f"{path}/machine.json")))


@dataclass(frozen=True)
class KernelSvm:
    """SVM estimator with the RBF kernel ``exp(-gamma * squared distance)`` and penalty ``c`` on margin violations.

    ``gamma`` may be a number, ``auto`` for ``1 / n_features``, or ``scale`` for that divided by the variance of
    all training feature values. A fit that has not converged after ``max_passes`` passes over the data stops
    with a ``ConvergenceWarning``.
    """

    c: float = 10.0
    gamma: float | str = "scale"
    n_landmarks: int = 256
    max_passes: int = 1000
    seed: int = SEED

    def fit(self, examples: DataFrame) -> SvmModel:
        """Fit on all the examples."""
        (machine,) = fit_svms(
            examples.withColumn("fold_no", F.lit(0)), [self], [NO_FOLD]
        )[NO_FOLD]
        return SvmModel(machine)

    @staticmethod
    def predict_held_out(
        configs: Sequence["KernelSvm"], folds: DataFrame, n_folds: int
    ) -> DataFrame:
        """Return an out-of-fold prediction for each row and configuration (``setting_no``)."""
        models_by_fold = fit_svms(folds, configs, range(n_folds))

        def predict(features: np.ndarray, fold_no: np.ndarray) -> np.ndarray:
            predictions = np.zeros((len(features), len(models_by_fold[0])))
            for fold, models in models_by_fold.items():
                for i, model in enumerate(models):
                    predictions[fold_no == fold, i] = model.margins(
                        features[fold_no == fold]
                    ).argmax(axis=1)
            return predictions

        predicted = map_features(predict, "fold_no").cast("array<int>")
        return folds.select(
            "fold_no",
            "actual",
            F.posexplode(predicted).alias("setting_no", "predicted"),
        )


class _KernelSpace(NamedTuple):
    """The kernel feature space for one held-out fold, shared by configurations that differ only in ``c``.

    ``basis`` maps the L2-regularised weights to kernel coefficients.
    """

    held_out: int
    landmarks: np.ndarray
    gamma: float
    basis: np.ndarray
    setting_nos: list[int]


def fit_svms(
    examples: DataFrame, configs: Sequence[KernelSvm], held_out: Sequence[int]
) -> dict[int, list[Machine]]:
    """Fit one model per configuration and held-out fold, training on the remaining folds."""
    with sharded(examples, _SHARDING) as shards:
        spaces, spectra = _decorrelate(
            shards, _build_kernel_spaces(examples, shards, configs, held_out)
        )
        coefficients = _solve(shards, spaces, spectra, configs)
    models_by_fold = {fold: [None] * len(configs) for fold in held_out}
    for space, space_coefs in zip(spaces, coefficients):
        for i, coefs in zip(
            space.setting_nos, np.hsplit(space_coefs, len(space.setting_nos))
        ):
            models_by_fold[space.held_out][i] = Machine(
                space.landmarks, space.gamma, coefs
            )
    return models_by_fold


def _rbf_kernel(
    features: np.ndarray, landmarks: np.ndarray, gamma: float
) -> np.ndarray:
    """Compute the row-by-landmark RBF kernel, plus a trailing column of ones, with a single matrix product."""
    return _similarity(_augment_features(features), gamma * _marks(landmarks))


def _augment_features(features: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [features, (features**2).sum(axis=1), np.ones(len(features))]
    )


def _marks(landmarks: np.ndarray) -> np.ndarray:
    """Build the matrix that maps an augmented row to its negative squared distance to each landmark, followed by 0."""
    augmented = np.column_stack(
        [2 * landmarks, -np.ones(len(landmarks)), -(landmarks**2).sum(axis=1)]
    )
    return np.vstack([augmented, np.zeros(augmented.shape[1])]).T


def _similarity(rows: np.ndarray, marks: np.ndarray) -> np.ndarray:
    exponents = rows @ marks
    return np.exp(exponents, out=exponents)


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _ROWS_PER_BATCH]
        for start in range(0, max(len(rows), 1), _ROWS_PER_BATCH)
    ]


def _build_kernel_spaces(
    examples: DataFrame,
    shards: Shards,
    configs: Sequence[KernelSvm],
    held_out: Sequence[int],
) -> list[_KernelSpace]:
    """Sample landmarks and resolve gamma for each fold, using only its training rows."""

    def compute_power_sums(blocks: Iterator[Block]) -> Iterator[np.ndarray]:
        for block in blocks:
            train_features = [
                block.features[block.fold_no != fold] for fold in held_out
            ]
            yield np.array(
                [
                    [values.size, values.sum(), (values**2).sum()]
                    for values in train_features
                ]
            )

    if len({(config.n_landmarks, config.seed) for config in configs}) > 1:
        raise ValueError(
            "Settings that are fitted together may differ only in c and gamma"
        )
    n_landmarks = configs[0].n_landmarks
    sample = (
        seeded_sample(examples, 3 * n_landmarks, configs[0].seed)
        .select("features", "fold_no")
        .collect()
    )

    spaces = []
    for fold, (count, total, sum_squares) in zip(
        held_out, shards.sum(compute_power_sums)
    ):
        candidates = [row.features for row in sample if row.fold_no != fold]
        landmarks = np.resize(candidates, (n_landmarks, len(sample[0].features)))
        variance = sum_squares / count - (total / count) ** 2 if count else 0.0
        auto_gamma = 1 / landmarks.shape[1]
        gamma_presets = {
            "auto": auto_gamma,
            "scale": auto_gamma / variance if variance > 0 else auto_gamma,
        }
        by_gamma = defaultdict(list)
        for i, config in enumerate(configs):
            by_gamma[float(gamma_presets.get(config.gamma, config.gamma))].append(i)
        spaces += [
            _KernelSpace(fold, landmarks, g, _whitening_matrix(landmarks, g), ids)
            for g, ids in by_gamma.items()
        ]
    return spaces


def _whitening_matrix(landmarks: np.ndarray, gamma: float) -> np.ndarray:
    """Compute the pseudo-inverse square root of the landmark kernel matrix, extended with the intercept scale."""
    eigvals, eigvecs = np.linalg.eigh(_rbf_kernel(landmarks, landmarks, gamma)[:, :-1])
    basis = np.pad(
        eigvecs / np.sqrt(np.where(eigvals > 1e-10 * eigvals[-1], eigvals, np.inf)),
        (0, 1),
    )
    basis[-1, -1] = _INTERCEPT_SCALE
    return basis


def _decorrelate(
    shards: Shards, spaces: list[_KernelSpace]
) -> tuple[list[_KernelSpace], list[np.ndarray]]:
    """Rotate each basis to the principal axes of the data, and also return the scatter matrix eigenvalues.

    The rotation preserves the L2 penalty and makes the Hessian nearly diagonal, so it is easy to precondition.
    """
    by_gamma, scatter = defaultdict(list), {}
    for i, space in enumerate(spaces):
        by_gamma[space.gamma].append(i)
    pools, projections = zip(
        *(_pool_kernel_spaces([spaces[i] for i in ids]) for ids in by_gamma.values())
    )
    for pool in zip(by_gamma.values(), projections, shards.sum(_scatter_sums, pools)):
        scatter |= {
            i: projection @ joint_scatter @ projection.T
            for i, projection, joint_scatter in zip(*pool)
        }
    eigenpairs = [np.linalg.eigh(scatter[i]) for i in range(len(spaces))]
    rotated = [
        space._replace(basis=space.basis @ eigvecs)
        for space, (_, eigvecs) in zip(spaces, eigenpairs)
    ]
    return rotated, [eigvals.clip(0) for eigvals, _ in eigenpairs]


def _pool_kernel_spaces(spaces: list[_KernelSpace]) -> tuple[tuple, list[np.ndarray]]:
    """Pool spaces with equal gamma into (held-out folds, landmark matrix, joint basis) and a projection per space.

    Folds share most of their landmarks, so the joint basis is only slightly larger than that of a single fold.
    """
    landmarks, inverse = np.unique(
        np.vstack([space.landmarks for space in spaces]), axis=0, return_inverse=True
    )
    bases = np.zeros((len(spaces), len(landmarks) + 1, spaces[0].basis.shape[1]))
    for basis, space, landmark_indices in zip(
        bases, spaces, inverse.reshape(len(spaces), -1)
    ):
        np.add.at(basis, [*landmark_indices, -1], space.basis)
    # The stacked projections are orthonormal, so they do not amplify rounding errors in the sums.
    projections, joint_basis = np.linalg.qr(np.hstack(bases).T)
    held_out = np.array([space.held_out for space in spaces])
    return (held_out, spaces[0].gamma * _marks(landmarks), joint_basis.T), np.vsplit(
        projections, len(spaces)
    )


def _scatter_sums(
    pools: Sequence[tuple], blocks: Iterator[Block]
) -> Iterator[list[np.ndarray]]:
    """Accumulate the scatter matrix of the training rows in the joint basis, per pool and held-out fold."""
    sums = [
        np.zeros((len(held_out), basis.shape[1], basis.shape[1]))
        for held_out, _, basis in pools
    ]
    for block in blocks:
        rows = _augment_features(block.features)
        for fold in np.unique(block.fold_no):
            fold_rows = rows.compress(block.fold_no == fold, axis=0)
            for (held_out, marks, basis), scatter in zip(pools, sums):
                if (is_train := held_out != fold).any():
                    mapped = np.concatenate(
                        [
                            _similarity(batch, marks) @ basis
                            for batch in _split_into_batches(fold_rows)
                        ]
                    )
                    scatter[is_train] += mapped.T @ mapped
    yield sums


def _solve(
    shards: Shards,
    spaces: list[_KernelSpace],
    spectra: list[np.ndarray],
    configs: Sequence[KernelSvm],
) -> list[np.ndarray]:
    """Minimise ``|w|^2 / 2 + c * loss`` for each configuration and tier pair; return the coefficients per space."""
    penalties = [
        np.repeat([configs[i].c for i in space.setting_nos], PAIRWISE_SIGNS.shape[1])
        for space in spaces
    ]
    scaling = np.vstack(
        [
            (1 + np.outer(c, spectrum) / 2) ** -0.5
            for c, spectrum in zip(penalties, spectra)
        ]
    )
    c = np.concatenate(penalties)
    split_indices = np.cumsum([len(c_values) for c_values in penalties])[:-1]
    hinge_sums = CachedPickle(_hinge_sums)

    def to_coefficients(params: np.ndarray) -> list[np.ndarray]:
        return [
            space.basis @ weights.T
            for space, weights in zip(
                spaces, np.vsplit(params * scaling, split_indices)
            )
        ]

    def evaluate(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        trials = [
            (s.held_out, s.landmarks, s.gamma, coefs)
            for s, coefs in zip(spaces, to_coefficients(params))
        ]
        sums = shards.sum(hinge_sums, trials)
        loss = np.concatenate([loss for loss, _ in sums])
        loss_gradient = np.vstack(
            [gradient @ space.basis for space, (_, gradient) in zip(spaces, sums)]
        )
        weights = params * scaling
        return (weights**2).sum(axis=1) / 2 + c * loss, (
            weights + c[:, None] * loss_gradient
        ) * scaling

    return to_coefficients(
        minimise(
            evaluate,
            scaling.shape,
            _TOLERANCE,
            max(config.max_passes for config in configs),
        )
    )


def _hinge_sums(
    trials: Sequence[tuple], blocks: Iterator[Block]
) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """Accumulate the smoothed hinge loss and gradient of each coefficient column, per held-out fold and model."""
    by_gamma = defaultdict(dict)
    for i, (held_out, landmarks, gamma, coefficients) in enumerate(trials):
        by_gamma[gamma][i] = held_out, landmarks, coefficients
    kernels = [_SharedKernel(*group) for group in by_gamma.items()]
    for block in blocks:
        rows = _augment_features(block.features)
        for fold, tier in product(np.unique(block.fold_no), TIERS):
            group_rows = rows.compress(
                (block.fold_no == fold) & (block.actual == tier), axis=0
            )
            for kernel in kernels:
                kernel.add(group_rows, fold, tier)
    sums = dict(item for kernel in kernels for item in kernel.sums())
    yield [sums[i] for i in range(len(trials))]


class _SharedKernel:
    """Accumulates hinge losses and gradients for models with the same gamma.

    Folds share most of their landmarks, so each kernel value is computed once and reused across folds.
    """

    def __init__(self, gamma: float, trials: dict[int, tuple]):
        index_by_key = {}
        landmarks = []
        held_out = []
        self._cells = {}
        for i, (fold, trial_landmarks, coefficients) in trials.items():
            # A landmark duplicated within one model needs a separate index for each occurrence.
            occurrences, landmark_indices = Counter(), []
            for landmark, key in zip(trial_landmarks, map(bytes, trial_landmarks)):
                occurrences[key] += 1
                landmark_indices.append(
                    index_by_key.setdefault((key, occurrences[key]), len(index_by_key))
                )
                landmarks += [landmark] * (len(index_by_key) - len(landmarks))
            self._cells[i] = np.ix_(
                len(held_out) + np.arange(coefficients.shape[1]),
                [*landmark_indices, -1],
            )
            held_out += [fold] * coefficients.shape[1]
        self._marks = gamma * _marks(np.array(landmarks))
        self._held_out = np.array(held_out)
        self._coefficients, self._gradient = np.zeros(
            (2, len(held_out), len(landmarks) + 1)
        )
        self._sides = np.tile(PAIRWISE_SIGNS, len(held_out) // PAIRWISE_SIGNS.shape[1])
        self._loss = np.zeros(len(held_out))
        for i, (_, _, coefficients) in trials.items():
            self._coefficients[self._cells[i]] = coefficients.T

    def add(self, rows: np.ndarray, fold: int, tier: int) -> None:
        """Add the loss and gradient of augmented rows from one fold and tier, for the classifiers trained on them."""
        columns = np.flatnonzero((self._held_out != fold) & (self._sides[tier] != 0))
        if not len(columns) or not len(rows):
            return
        signs = self._sides[tier, columns, None]
        signed_coefs = signs * self._coefficients[columns]
        loss = 0
        gradient = 0
        for batch in _split_into_batches(rows):
            similarity = _similarity(batch, self._marks)
            violation = 1 + _SMOOTHING / 2 - signed_coefs @ similarity.T
            derivative = (violation / _SMOOTHING).clip(0, 1)
            loss += (derivative * (violation - derivative * (_SMOOTHING / 2))).sum(
                axis=1
            )
            gradient += derivative @ similarity
        self._loss[columns] += loss
        self._gradient[columns] -= signs * gradient

    def sums(self) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
        """Return each trial's index with its accumulated losses and gradients."""
        return (
            (i, (self._loss[indexer[0][:, 0]], self._gradient[indexer]))
            for i, indexer in self._cells.items()
        )
