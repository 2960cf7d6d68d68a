"""The arithmetic of a feed-forward network on one mini-batch, as run inside a task."""

import math
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from tiercraft.ml.base import log_softmax

_NORM_EPSILON = 1e-5
_NORM_MOMENTUM = 0.1
_ADAM_BETAS = (0.9, 0.999)
_ADAM_EPSILON = 1e-8
# The moments of a unit that never fires decay into subnormal floats, on which arithmetic is many times slower. They are
# set to zero on their way there, at sizes that are far too small to move a weight.
_NEGLIGIBLE_MOMENTS = {"first": 1e-25, "second": 1e-33}
_FLUSH_INTERVAL_STEPS = 64
_CACHE_LINE_BYTES = 64
_MAX_CACHED_BATCH_SIZES = 4
# The outputs of this many rows stay in the processor's cache from one operation to the next.
_INFERENCE_BATCH_SIZE = 240
# OpenBLAS takes a matrix product of up to this many multiplications without first repacking its factors.
_SMALL_MATMUL_THRESHOLD = 1_000_000


class Layers(NamedTuple):
    """Layer ``sizes`` from input to output. Each hidden layer is linear, rectified, normalised and dropped out.

    The state of training is a dict of flat arrays, so that shards can average it: ``weights``, the running
    ``norms`` of batch normalisation, and Adam's ``first`` and ``second`` moments and count of ``steps``.
    """

    sizes: tuple[int, ...]
    batch_norm: bool
    dropout: tuple[float, ...]

    def initial_state(self, rng: np.random.Generator) -> dict[str, np.ndarray]:
        """Weights uniform within one over the root of the fan-in; normalisation starts as the identity."""
        pieces = []
        for fan_in, width in zip(self.sizes, self.sizes[1:]):
            pieces += [
                rng.uniform(-1, 1, (fan_in + 1) * width) / np.sqrt(fan_in),
                np.ones(width),
                np.zeros(width),
            ]
        weights = np.concatenate(pieces)
        hidden = sum(self.sizes[1:-1])
        norms = np.stack([np.zeros(hidden), np.ones(hidden)])
        return {
            "weights": weights,
            "norms": norms,
            "first": 0 * weights,
            "second": 0 * weights,
            "steps": np.zeros(1),
        }

    def log_probabilities(self, state: dict, features: np.ndarray) -> np.ndarray:
        """Inference: no dropout, and normalisation by the running statistics."""
        *hidden, (matrix, bias, _, _) = self._unpack(aligned(state["weights"]))
        norms = [
            (mean, np.sqrt(variance + _NORM_EPSILON))
            for mean, variance in self._norms(state)
        ]
        scores = np.empty((len(features), len(bias)), np.result_type(features, matrix))
        zeros = [
            np.zeros((_INFERENCE_BATCH_SIZE, width), scores.dtype)
            for width in self.sizes[1:-1]
        ]
        steps = list(zip(hidden, norms, zeros, map(aligned, zeros)))
        for start in range(0, len(features), _INFERENCE_BATCH_SIZE):
            rows = features[start : start + _INFERENCE_BATCH_SIZE]
            for (inner, offset, gain, shift), (mean, spread), zero, room in steps:
                rows = _matmul(rows, inner, room[: len(rows)])
                rows += offset
                np.maximum(rows, zero[0], out=rows)
                if self.batch_norm:
                    rows -= mean
                    rows /= spread
                    rows *= gain
                    rows += shift
            np.matmul(rows, matrix, out=scores[start : start + _INFERENCE_BATCH_SIZE])
        return np.ascontiguousarray(log_softmax(np.add(scores, bias, order="F")))

    def gradient(
        self,
        state: dict,
        features: np.ndarray,
        actual: np.ndarray,
        shares: np.ndarray,
        rng: np.random.Generator,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Log probabilities in training mode, and the gradient of the cross-entropy weighted by ``shares``."""
        is_actual = actual[:, None] == np.arange(self.sizes[-1])
        return Backpropagation(self, state).run(
            add_bias_column(features), is_actual, shares, Dropout(rng)
        )

    def dropout_for(
        self, batch_sizes: Sequence[int], rng: np.random.Generator
    ) -> "Dropout":
        """The dropout of a run of mini-batches, drawn in one go, which is faster than between their steps."""
        dropping = [
            (width, rate) for width, rate in zip(self.sizes[1:], self.dropout) if rate
        ]
        return Dropout(
            rng,
            [((size, width), rate) for size in batch_sizes for width, rate in dropping],
        )

    def _unpack(self, flat: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Views of each layer's matrix, bias, and gain and shift after normalisation."""
        start = 0
        for fan_in, width in zip(self.sizes, self.sizes[1:]):
            layer = flat[start : start + (fan_in + 3) * width].reshape(-1, width)
            start += layer.size
            yield layer[:fan_in], *layer[fan_in:]

    def _norms(self, state: dict) -> list[np.ndarray]:
        return np.hsplit(state["norms"], np.cumsum(self.sizes[1:-2], dtype=int))


class Dropout:
    """Takes over a default generator, and keeps the units whose single-precision draw from it would reach the rate.

    Such a draw is the top 24 bits of half a random word, and whole words come several times faster.
    ``planned`` lists the shape and rate of the first calls to ``factors``, whose units are then drawn at once.
    """

    def __init__(
        self,
        rng: np.random.Generator,
        planned: Iterable[tuple[tuple[int, ...], float]] = (),
    ):
        self._words = rng.bit_generator.random_raw
        state = rng.bit_generator.state
        self._spare = np.array([state["uinteger"]] * state["has_uint32"], np.uint32)
        self._lowest_kept = {}
        self._drawn = deque(self._draw(shape, rate) for shape, rate in planned)

    def factors(
        self, outputs: np.ndarray, rate: float, out: np.ndarray | None = None
    ) -> np.ndarray:
        """Zero for each output that is dropped, and for the others what makes up for that."""
        is_kept = (
            self._drawn.popleft() if self._drawn else self._draw(outputs.shape, rate)
        )
        kept = _mask_to_float(is_kept, np.empty_like(outputs) if out is None else out)
        kept *= 1 / outputs.dtype.type(1 - rate)
        return kept

    def _draw(self, shape: tuple[int, ...], rate: float) -> np.ndarray:
        size = math.prod(shape)
        halves = (
            self._words((size - len(self._spare) + 1) // 2)
            .astype("<u8", copy=False)
            .view("<u4")
        )
        if len(self._spare):
            halves = np.concatenate([self._spare, halves])
        draws, self._spare = halves[:size].reshape(shape), halves[size:].copy()
        if rate not in self._lowest_kept:
            self._lowest_kept[rate] = np.uint32(
                math.ceil(np.float32(rate) * 2**24) << 8
            )
        return draws >= self._lowest_kept[rate]


class Backpropagation:
    """``Layers.gradient`` for many mini-batches in a row, with a state whose arrays only change in place.

    Arithmetic on a mini-batch takes hardly longer than setting it up, so views are made once and arrays are reused.
    """

    def __init__(self, layers: Layers, state: dict):
        batch = {
            "weights": aligned(np.zeros_like(state["weights"])),
            "norms": np.zeros_like(state["norms"]),
        }

        @lru_cache(_MAX_CACHED_BATCH_SIZES)
        def hidden_for(size: int) -> list[_HiddenLayer]:
            return [
                _HiddenLayer(layers, no, state, batch, size)
                for no in range(len(layers.dropout))
            ]

        self._batch_norm = layers.batch_norm
        self._state = state
        self._batch = batch
        self._hidden_for = hidden_for
        *_, self._last = layers._unpack(state["weights"])
        *_, self._last_slots = layers._unpack(batch["weights"])

    def run(
        self,
        features: np.ndarray,
        is_actual: np.ndarray,
        shares: np.ndarray,
        dropout: Dropout,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Log probabilities, and the gradient, which the next run overwrites.

        The features come ``with_ones``, and ``is_actual`` has a column per tier.
        """
        hidden = self._hidden_for(len(features))
        outputs = features if hidden else features[:, :-1]
        for layer in hidden:
            outputs = layer.forward(outputs, dropout)
        if self._batch_norm:
            self._follow_batch_statistics(len(features))
        (matrix, bias, _, _), (d_matrix, d_bias, _, _) = self._last, self._last_slots
        # Stored by tier, the scores are a few long vectors and not many short ones.
        log_p = log_softmax(np.add(outputs.dot(matrix), bias, order="F"))

        delta = np.ascontiguousarray((np.exp(log_p) - is_actual) * shares[:, None])
        np.matmul(outputs.T, delta, out=d_matrix)
        np.add.reduce(delta, out=d_bias)
        for layer in reversed(hidden):
            delta = layer.backward(delta, matrix)
            matrix = layer.matrix
        return log_p, self._batch["weights"]

    def _follow_batch_statistics(self, size: int) -> None:
        change = self._batch["norms"]
        variance = self._batch["norms"][1]
        variance *= size
        variance /= max(size - 1, 1)
        change -= self._state["norms"]
        change *= _NORM_MOMENTUM
        self._state["norms"] += change


class _HiddenLayer:
    """A hidden layer for mini-batches of one size. It leaves their gradient and statistics in the arrays of ``batch``.

    All work is done in three arrays, each reused once its content is spent, so that they stay in the processor's cache.
    """

    def __init__(self, layers: Layers, no: int, state: dict, batch: dict, size: int):
        self.matrix, self._offset, self._gain, self._shift = list(
            layers._unpack(state["weights"])
        )[no]
        self._d_matrix, self._d_offset, self._d_gain, self._d_shift = list(
            layers._unpack(batch["weights"])
        )[no]
        self._mean, self._variance = layers._norms(batch)[no]
        self._batch_norm = layers.batch_norm
        self._rate = layers.dropout[no]
        self._is_first = no == 0
        width = len(self._offset)
        dtype = self._offset.dtype
        if self._is_first:
            # The bias is stored right after the matrix, so it is the row that meets the features' column of ones.
            end = self.matrix.size + width
            self.matrix, self._d_matrix = (
                each["weights"][:end].reshape(-1, width) for each in (state, batch)
            )
        self._arrays = [aligned(np.zeros((size, width), dtype)) for _ in range(3)]
        self._is_active = aligned(np.zeros((size, width), bool))
        self._inputs = None
        self._spread = None
        self._ones = np.ones((2, size), dtype)
        self._sums = np.zeros((2, width), dtype)
        self._zero, self._size, self._epsilon = (
            np.array(value, dtype) for value in (0, size, _NORM_EPSILON)
        )

    def forward(self, inputs: np.ndarray, dropout: Dropout) -> np.ndarray:
        """The outputs in training mode, which last until ``backward``."""
        self._inputs, (normal, output, kept) = inputs, self._arrays
        rectified = _matmul(inputs, self.matrix, normal if self._batch_norm else output)
        if not self._is_first:
            rectified += self._offset
        np.greater(rectified, self._zero, out=self._is_active)
        kept.view(np.uint8).fill(0)
        np.maximum(rectified, kept, out=rectified)
        if self._batch_norm:
            normal -= np.divide(self._column_sums(normal), self._size, out=self._mean)
            np.divide(
                self._column_sums(np.square(normal, out=output)),
                self._size,
                out=self._variance,
            )
            self._spread = np.sqrt(self._variance + self._epsilon)
            normal /= self._spread
            np.multiply(normal, self._gain, out=output)
            output += self._shift
        if self._rate:
            output *= dropout.factors(output, self._rate, kept)
        return output

    def backward(self, next_delta: np.ndarray, next_matrix: np.ndarray) -> np.ndarray:
        """The loss's slope in this layer's linear outputs, from that in the next layer's."""
        normal, delta, spare = self._arrays
        np.matmul(next_delta, next_matrix.T, out=delta)
        if self._rate:
            delta *= spare
        if self._batch_norm:
            self._d_gain[:] = self._column_sums(np.multiply(delta, normal, out=spare))
            self._d_shift[:] = self._column_sums(delta)
            normal *= self._d_gain
            normal += self._d_shift
            normal /= self._size
            delta -= normal
            delta *= self._gain / self._spread
        delta *= _mask_to_float(self._is_active, spare)
        _matmul(self._inputs.T, delta, self._d_matrix)
        if not self._is_first:
            self._d_offset[:] = self._column_sums(delta)
        return delta

    def _column_sums(self, values: np.ndarray) -> np.ndarray:
        """A product with ones is three times faster than a sum. With one row of them, BLAS would add out of order."""
        return self._ones.dot(values, self._sums)[0]


def aligned(values: np.ndarray) -> np.ndarray:
    """A copy that starts on a cache line, so that no vector instruction has to read two of them."""
    room = np.empty(values.nbytes + _CACHE_LINE_BYTES, np.uint8)
    copy = np.ndarray(
        values.shape, values.dtype, room, -room.ctypes.data % _CACHE_LINE_BYTES
    )
    copy[...] = values
    return copy


def add_bias_column(features: np.ndarray) -> np.ndarray:
    """The features and a last column of ones, by which one matrix product also adds the bias."""
    return np.hstack([features, np.ones((len(features), 1), features.dtype)])


def _matmul(left: np.ndarray, right: np.ndarray, out: np.ndarray) -> np.ndarray:
    """A matrix product, taken in two halves if that makes them small."""
    half = (len(left) + 1) // 2
    if half * right.size <= _SMALL_MATMUL_THRESHOLD < len(left) * right.size:
        np.matmul(left[:half], right, out=out[:half])
        np.matmul(left[half:], right, out=out[half:])
        return out
    return np.matmul(left, right, out=out)


def _mask_to_float(marks: np.ndarray, out: np.ndarray) -> np.ndarray:
    """NumPy converts bytes to floats much faster than it does booleans."""
    out[...] = marks.view(np.uint8)
    return out


def adam_step(
    state: dict,
    gradient: np.ndarray,
    learning_rate: float,
    room: Sequence = (None, None),
) -> None:
    """Move the weights, in place, by one step of Adam (Kingma and Ba, 2015). ``room`` is two arrays to work in."""
    state["steps"][0] += 1
    first = state["first"]
    second = state["second"]
    steps = float(state["steps"][0])
    if steps % _FLUSH_INTERVAL_STEPS < 1:
        for name, negligible in _NEGLIGIBLE_MOMENTS.items():
            state[name][np.abs(state[name]) < negligible] = 0
    move = np.subtract(gradient, first, out=room[0])
    move *= 1 - _ADAM_BETAS[0]
    first += move
    scale = np.square(gradient, out=room[1])
    scale -= second
    scale *= 1 - _ADAM_BETAS[1]
    second += scale
    np.sqrt(np.divide(second, 1 - _ADAM_BETAS[1] ** steps, out=scale), out=scale)
    scale += _ADAM_EPSILON
    np.multiply(first, learning_rate / (1 - _ADAM_BETAS[0] ** steps), out=move)
    move /= scale
    state["weights"] -= move
