"""A gated recurrent network with a class-factored softmax: the arithmetic that runs inside one task.

Tokens lie in the cells of a square grid. Cell ``c`` is member ``c % side`` of class ``c // side``, and its probability
is that of its class times that of the member. A common token has a cell to itself. Rarer ones are the leaves of a
binary tree in their cell, whose every fork is predicted from the state too, so the cost of a prediction grows only
with the logarithm of the vocabulary. Token 0 ends a document, and the state is cleared after it. Arrays over time
have the shape (step, feature, stream).
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import cycle, pairwise

import numpy as np

from tiercraft.llm.arrays import run_start_mask
from tiercraft.llm.token_grid import TokenGrid, Trees

END_TOKEN = 0
PER_TOKEN_WEIGHTS = ("embedding", "forks")
Weights = dict[str, np.ndarray]

_SCORED_AT_ONCE = 8192
_MIN_UPDATES = 100
# So many streams, or predictions, keep the arrays of one step within a core's cache.
_MAX_STREAMS = 512
_PREDICT_BATCH_SIZE = 1000
_MAX_SAFE_LOGIT = 80


def init_shared_weights(grid: TokenGrid, hidden: int, seed: int) -> Weights:
    """The untrained weights that all tokens share. They predict the cells in proportion to their counts."""
    side = math.ceil(math.sqrt(len(grid.cell_counts)))
    random = np.random.default_rng(seed)
    counts = np.append(
        grid.cell_counts, np.full(side * side - len(grid.cell_counts), 1e-9)
    ).reshape(side, side)
    weights = {
        "input": np.pad(
            random.normal(0, hidden**-0.5, (3 * hidden, hidden)), ((0, 0), (0, 1))
        ),
        "recurrent": random.normal(0, 0.5 * hidden**-0.5, (3 * hidden, hidden)),
        "classes": np.zeros((side, hidden + 1)),
        "members": np.zeros((side, side, hidden + 1)),
    }
    # The update gates start with memories of one to some dozens of tokens.
    weights["input"][:hidden, -1] = np.linspace(-2, 4, hidden)
    weights["classes"][:, -1] = np.log(counts.sum(axis=1) / counts.sum())
    weights["members"][:, :, -1] = np.log(counts / counts.sum(axis=1, keepdims=True))
    return {name: values.astype(np.float32) for name, values in weights.items()}


def init_token_weights(
    name: str, grid: TokenGrid, numbers: np.ndarray, hidden: int, seed: int
) -> np.ndarray:
    """The untrained rows of ``embedding`` or ``forks`` for a run of numbers."""
    if name == "embedding":
        return 0.1 * np.random.default_rng([seed, numbers[0]]).standard_normal(
            (len(numbers), hidden), np.float32
        )
    return np.pad(
        grid.log_odds(numbers)[:, None].astype(np.float32), ((0, 0), (hidden, 0))
    )


@dataclass(frozen=True)
class SparseRows:
    """A matrix of ``height`` rows that is zero outside the distinct ``rows``."""

    rows: np.ndarray
    values: np.ndarray
    height: int

    @classmethod
    def summed(
        cls, rows: np.ndarray, terms: Callable[[np.ndarray], np.ndarray], height: int
    ) -> "SparseRows":
        """The sum of terms that each go to one of the ``rows``, given a function from positions to their terms."""
        keys = np.sort(rows.astype(np.int64) << 32 | np.arange(len(rows)))
        rows, positions = keys >> 32, keys & 0xFFFFFFFF
        is_first = run_start_mask(rows)
        firsts = np.flatnonzero(is_first)
        later = np.flatnonzero(~is_first)
        sums = terms(positions.take(firsts))
        cells = (later - np.arange(1, len(later) + 1))[:, None] * sums.shape[
            1
        ] + np.arange(sums.shape[1])
        np.add.at(sums.ravel(), cells.ravel(), terms(positions.take(later)).ravel())
        return cls(rows.take(firsts), sums, height)

    def add_to(self, matrix: np.ndarray, scales: np.ndarray | None = None) -> None:
        """Add each row, times its scale."""
        sums = matrix.take(self.rows, 0)
        sums += self.values if scales is None else _scale_rows(self.values, scales)
        _put_rows(matrix, self.rows, sums)

    def __array__(self, dtype=None, copy=None) -> np.ndarray:
        dense = np.zeros(
            (self.height, self.values.shape[1]), dtype or self.values.dtype
        )
        dense[self.rows] = self.values
        return dense


@dataclass(frozen=True)
class Gru:
    """The weights by name. The last column of ``input``, ``classes``, ``members`` and ``forks`` is the bias.

    ``embedding`` and ``forks`` need rows only for the tokens of ``trees``.
    """

    weights: Weights
    trees: Trees

    def log_likelihoods(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The natural log probability of each whole document of a run of documents.

        Documents of similar length advance side by side, a window at a time, each carrying its state into its next.
        """
        by_length = np.argsort(-np.diff(offsets))
        inputs = np.insert(tokens, 0, END_TOKEN)
        totals = np.zeros(len(by_length))
        for some in np.split(
            by_length, range(_MAX_STREAMS, len(by_length), _MAX_STREAMS)
        ):
            starts = offsets[some]
            lengths = offsets[some + 1] - offsets[some]
            state, done = self.blank_state(len(some)), 0
            while n_active := np.count_nonzero(lengths > done):
                steps = np.arange(
                    done, min(done + _SCORED_AT_ONCE // n_active + 1, lengths[0])
                )[:, None]
                positions = starts[:n_active] + steps
                inside = np.flatnonzero(steps < lengths[:n_active])
                states = self._recur(
                    inputs.take(positions, mode="clip"), state[:, :n_active]
                )
                chances = self._predict(
                    _rows(states), tokens.take(positions.take(inside)), inside
                )
                totals[some[:n_active]] += np.bincount(
                    inside % n_active, chances, n_active
                )
                state, done = states[-1], done + len(steps)
        return totals

    def train(
        self, tokens: np.ndarray, window: int, first_rate: float, last_rate: float
    ) -> None:
        """One pass of Adam, in place, over a run of documents, which is read as several streams side by side.

        States are carried from one window of steps to the next, but gradients stop at the window's start. Of the
        weights with a row per token, a window moves only the rows it used, without momentum.
        """
        n_streams = min(len(tokens) // (window * _MIN_UPDATES) + 1, _MAX_STREAMS)
        shape = n_streams, math.ceil(len(tokens) / n_streams)
        inputs = np.resize(np.roll(tokens, 1), shape).T
        targets = np.resize(tokens, shape).T
        state = self.blank_state(n_streams)
        means = {}
        squares = {}
        for name, values in self.weights.items():
            kept = len(values) if name in PER_TOKEN_WEIGHTS else values.shape
            means[name], squares[name] = np.zeros(kept, values.dtype), np.zeros(
                kept, values.dtype
            )
        starts = range(0, len(inputs), window)
        for step, (start, rate) in enumerate(
            zip(starts, np.linspace(first_rate, last_rate, len(starts))), 1
        ):
            steps = slice(start, start + window)
            _, gradients, state = self.gradients(inputs[steps], targets[steps], state)
            size = float(rate) * math.sqrt(1 - 0.99**step)
            for name, gradient in gradients.items():
                values = self.weights[name]
                mean = means[name]
                square = squares[name]
                if isinstance(gradient, SparseRows):
                    rows, slopes = gradient.rows, gradient.values
                    recent = 0.99 * square[rows] + 0.01 / slopes.shape[1] * np.einsum(
                        "ij,ij->i", slopes, slopes
                    )
                    square[rows] = recent
                    gradient.add_to(values, -size / (np.sqrt(recent) + 1.0))
                else:
                    mean += 0.1 * (gradient - mean)
                    square += 0.01 * (gradient * gradient - square)
                    values -= size / (1 - 0.9**step) * mean / (np.sqrt(square) + 1.0)

    def blank_state(self, n_streams: int) -> np.ndarray:
        """The state before any token."""
        return np.zeros(
            (self.weights["recurrent"].shape[1], n_streams),
            self.weights["recurrent"].dtype,
        )

    def gradients(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, dict[str, np.ndarray | SparseRows], np.ndarray]:
        """The summed loss of one window, its gradient, and the state after it."""
        hidden = len(state)
        weights = self.weights
        trace = []
        gradients = {
            name: np.zeros_like(weights[name])
            for name in ("input", "recurrent", "classes", "members")
        }
        states = self._recur(inputs, state, trace)
        rows = _rows(states)
        chances = self._predict(rows, targets.ravel(), np.arange(len(rows)), gradients)
        d_states = rows.reshape(*inputs.shape, -1)[:, :, :-1]

        # In this order, the first three parts belong to the input weights and the last three to the recurrent ones.
        d_sums = np.empty((4 * hidden, state.shape[1]), state.dtype)
        d_proposal, d_update, d_reset, d_remembered = np.split(d_sums, 4)
        from_input = np.roll(weights["input"], hidden, 0)[:, :-1]
        d_input = gradients["input"]
        d_embedded = np.empty((*inputs.shape, hidden), state.dtype)
        d_state = np.zeros_like(state)
        for step, (
            embedded,
            goes_on,
            before,
            update,
            reset,
            gated,
            proposal,
            held,
        ) in reversed(list(enumerate(trace))):
            d_state += d_states[step].T
            d_before = d_state * update
            d_state -= d_before
            np.subtract(1, np.square(proposal, out=d_proposal), out=d_proposal)
            d_proposal *= d_state
            np.multiply(d_state, held, out=d_update)
            np.multiply(d_proposal, reset, out=d_remembered)
            np.subtract(d_proposal, d_remembered, out=d_reset)
            d_reset *= gated
            d_input += d_sums[:-hidden] @ embedded.T
            gradients["recurrent"] += d_sums[hidden:] @ before.T
            np.matmul(d_sums[:-hidden].T, from_input, out=d_embedded[step])
            d_before += weights["recurrent"].T @ d_sums[hidden:]
            np.multiply(d_before, goes_on, out=d_state)

        gradients["input"], n_tokens = np.roll(d_input, -hidden, 0), len(
            weights["embedding"]
        )
        terms = partial(d_embedded.reshape(-1, hidden).take, axis=0)
        gradients["embedding"] = SparseRows.summed(inputs.ravel(), terms, n_tokens)
        return -float(chances.sum()), gradients, states[-1]

    def _recur(
        self, inputs: np.ndarray, state: np.ndarray, trace: list | None = None
    ) -> np.ndarray:
        """The state after each step. ``trace`` receives what backpropagation needs to know of the steps."""
        hidden = len(state)
        given = self.weights["input"]
        recurrent = self.weights["recurrent"]
        # A sigmoid is half of one plus the tanh of half the sum.
        to_gates = 0.5 * np.hstack([given[:-hidden], recurrent[:-hidden]])
        to_proposal = given[-hidden:]
        to_remembered = recurrent[-hidden:]
        states = np.empty((len(inputs), *state.shape), state.dtype)
        # Without a trace, every step fills the same array, which then stays in cache.
        joined = np.empty(
            (1 if trace is None else len(inputs), 2 * hidden + 1, state.shape[1]),
            state.dtype,
        )
        joined[:, hidden] = 1
        half = np.array(0.5, state.dtype)
        embeddings = self.weights["embedding"]
        for both, tokens, goes_on, after in zip(
            cycle(joined), inputs, (inputs != END_TOKEN).astype(state.dtype), states
        ):
            both[:hidden] = embeddings.take(tokens, 0).T
            embedded = both[:-hidden]
            before = np.multiply(state, goes_on, out=both[-hidden:])
            gates = to_gates @ both
            np.tanh(gates, out=gates)
            gates *= half
            gates += half
            update, reset = gates[:hidden], gates[hidden:]
            gated = to_remembered @ before
            proposal = to_proposal @ embedded
            gated *= reset
            proposal += gated
            held = before - np.tanh(proposal, out=proposal)
            held *= update
            state = np.add(proposal, held, out=after)
            if trace is not None:
                trace.append(
                    (embedded, goes_on, before, update, reset, gated, proposal, held)
                )
        return states

    def _predict(
        self,
        rows: np.ndarray,
        targets: np.ndarray,
        places: np.ndarray,
        gradients: dict | None = None,
    ) -> np.ndarray:
        """The log probability of each target, given the row at its place.

        With ``gradients``, those of the output weights are added to it, and each row is replaced by its own.
        """
        weights = self.weights["forks"]
        levels = list(self.trees.paths(targets)) or [(np.arange(0),) * 3]
        in_trees = levels[0][0]
        features = rows.take(places[in_trees], 0)
        d_features, within, errors = (
            np.zeros_like(features),
            np.zeros(len(features)),
            [],
        )
        for _, forks, sides in levels:
            n = len(forks)
            chosen = weights.take(forks, 0)
            signs = (2 * sides - 1).astype(rows.dtype)
            margins = np.einsum("ij,ij->i", chosen, features[:n]) * signs
            logs = np.minimum(margins, 0) - np.log(1 + np.exp(-np.abs(margins)))
            within[:n] += logs
            if gradients is not None:
                errors.append((np.exp(logs) - 1) * signs)
                d_features[:n] += _scale_rows(chosen, errors[-1])

        chances = self._predict_cells(
            rows, self.trees.cells.take(targets), places, gradients
        )
        chances[in_trees] += within
        if gradients is not None:
            SparseRows(places[in_trees], d_features, len(rows)).add_to(rows)
            owners, errors = np.concatenate(
                [np.arange(len(level)) for level in errors]
            ), np.concatenate(errors)
            gradients["forks"] = SparseRows.summed(
                np.concatenate([forks for _, forks, _ in levels]),
                lambda some: _scale_rows(
                    features.take(owners.take(some), 0), errors.take(some)
                ),
                len(weights),
            )
        return chances

    def _predict_cells(
        self,
        rows: np.ndarray,
        targets: np.ndarray,
        places: np.ndarray,
        gradients: dict | None,
    ) -> np.ndarray:
        """As ``_predict``, with cells of the grid as targets."""
        classes = self.weights["classes"]
        members = self.weights["members"]
        order = np.argsort(targets, kind="stable")
        bits = np.empty(len(targets), rows.dtype)
        cells = targets.take(order)
        places = places.take(order)
        side = len(classes)
        class_of = cells // side
        wanted = np.stack([class_of, cells - class_of * side + side]).astype(np.intp)
        class_starts = np.flatnonzero(run_start_mask(class_of)).tolist()
        # States lie within 1 of 0, so a row's length bounds its logits. Small ones need no shift against overflow.
        longest = max(
            np.einsum("...i,...i", layer, layer).max()
            for layer in (classes[..., :-1], members[..., :-1])
        )
        bias = max(np.abs(layer[..., -1]).max() for layer in (classes, members))
        needs_shift = math.sqrt(longest * rows.shape[1]) + bias > _MAX_SAFE_LOGIT
        for first in range(0, len(order), _PREDICT_BATCH_SIZE):
            some = slice(first, first + _PREDICT_BATCH_SIZE)
            features = rows.take(places[some], 0)
            inner = class_starts[
                bisect_right(class_starts, first) : bisect_left(class_starts, some.stop)
            ]
            bounds = [0, *(start - first for start in inner), len(features)]
            groups = [
                (class_of.item(first + start), slice(start, stop))
                for start, stop in pairwise(bounds)
            ]

            # Logits are in bits, since powers of two are the cheapest to take.
            by_class, by_member = logits = np.empty(
                (2, side, len(features)), rows.dtype
            )
            columns = np.ascontiguousarray(features.T)
            columns *= math.log2(math.e)
            np.matmul(classes, columns, out=by_class)
            for no, group in groups:
                np.matmul(members[no], columns[:, group], out=by_member[:, group])
            chosen = wanted[:, some] * len(features) + np.arange(len(features))
            if needs_shift:
                logits -= logits.max(axis=1, keepdims=True)
            picked = logits.take(chosen)
            totals = np.ones(side, rows.dtype) @ np.exp2(logits, out=logits)
            np.add(*(picked - np.log2(totals)), out=bits[some])
            if gradients is None:
                continue

            logits *= 1 / totals[:, None]
            logits.put(chosen, logits.take(chosen) - 1)
            gradients["classes"] += by_class @ features
            d_features = np.empty_like(features)
            for no, group in groups:
                gradients["members"][no] += by_member[:, group] @ features[group]
                np.matmul(by_member[:, group].T, members[no], out=d_features[group])
            d_features += by_class.T @ classes
            _put_rows(rows, places[some], d_features)
        chances = np.empty(len(targets))
        chances.put(order, bits * math.log(2))
        return chances


def _put_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """As one opaque item, a row is stored much faster than number by number."""
    item = f"V{matrix.shape[1] * matrix.itemsize}"
    matrix.view(item).put(rows, values.view(item))


def _scale_rows(rows: np.ndarray, scales: np.ndarray) -> np.ndarray:
    return np.einsum("ij,i->ij", rows, scales)


def _rows(states: np.ndarray) -> np.ndarray:
    """A row per step and stream: the state, and a 1 for the bias."""
    n_steps, hidden, n_streams = states.shape
    rows = np.empty((n_steps, n_streams, hidden + 1), states.dtype)
    rows[:, :, :-1], rows[:, :, -1] = states.transpose(0, 2, 1), 1
    return rows.reshape(-1, hidden + 1)
