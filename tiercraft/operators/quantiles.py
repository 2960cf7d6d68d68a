"""Exact quantiles of columns of any size.

Spark's exact ``percentile`` buffers every distinct value of a group in one task. This module instead finds the
histogram cell that contains a target rank and refines it with finer histograms until the rank falls on a cell's
minimum or maximum. A large input is scanned twice, only partial counts are shuffled, and duplicate values are
aggregated into a single count.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercraft.session import create_local_dataframe
from tiercraft.storage import materialize

# Cells per power of two in the initial histogram. The log scale needs no prior knowledge of the value range.
_CELLS_PER_OCTAVE = 64
# Each refinement pass splits a cell into this many equal-width cells.
FINE_CELLS = 2048

Positions = Callable[[int], Sequence[float]]


class _HistogramCell(NamedTuple):
    group: tuple
    low: float
    high: float
    size: int


def compute_quantiles(values_df: DataFrame, **levels: float) -> DataFrame:
    """Compute one column per named quantile level for each non-empty group, interpolated at ``level * (n - 1)``.

    See ``values_at_positions`` for the input schema. The result has one row per group and is safe to broadcast.
    """
    quantiles_by_group = values_at_positions(
        values_df, lambda n: [level * (n - 1) for level in levels.values()]
    )
    schema = ", ".join(
        [*_key_fields(values_df), *[f"{name} double" for name in levels]]
    )
    return create_local_dataframe(
        values_df.sparkSession,
        [(*group, *row) for group, row in quantiles_by_group.items()],
        schema,
    )


def values_at_positions(
    values_df: DataFrame, positions: Positions, n_fine_cells: int = FINE_CELLS
) -> dict[tuple, list[float]]:
    """Look up the zero-based ``positions(n)`` in each group's ``n`` sorted values, with linear interpolation.

    ``values_df`` has a double column ``value`` that is finite or null. Its other columns are non-null grouping
    keys from a small, fixed set, such as column names or tiers. Null values are ignored.
    """
    keys = [name for name in values_df.columns if name != "value"]
    coarse_histograms = _collect_histograms(
        values_df.where(F.isnotnull("value")),
        keys,
        _magnitude_bucket("value"),
        F.col("value") > 0,
    )
    target_positions = {
        group: positions(sum(cell.size for cell in cells))
        for group, cells in coarse_histograms.items()
    }
    rank_locations = {
        (group, rank): _locate(coarse_histograms[group], rank)
        for group in target_positions
        for position in target_positions[group]
        for rank in (math.floor(position), math.ceil(position))
    }

    n_scanned = sum(cell.size for cells in coarse_histograms.values() for cell in cells)
    while unresolved_cells := {
        cell for cell, _ in rank_locations.values() if cell.low < cell.high
    }:
        # Dense cells may need several more passes, so materialise their rows to avoid rescanning a large input.
        if n_scanned > n_fine_cells**2 and any(
            cell.size > n_fine_cells for cell in unresolved_cells
        ):
            values_df = materialize(
                _filter_to_cells(values_df, keys, unresolved_cells).select(
                    *values_df.columns
                )
            )
            n_scanned = sum(cell.size for cell in unresolved_cells)
        cell_index = F.floor(
            (F.col("value") - F.col("_low"))
            / (F.col("_high") - F.col("_low"))
            * n_fine_cells
        )
        fine_cell = F.when(F.col("_size") > n_fine_cells, cell_index).otherwise(
            F.col("value")
        )
        fine_histograms = _collect_histograms(
            _filter_to_cells(values_df, keys, unresolved_cells),
            keys,
            F.col("_low"),
            fine_cell,
        )
        for key, (cell, rank) in rank_locations.items():
            if cell in unresolved_cells:
                rank_locations[key] = _locate(
                    [
                        subcell
                        for subcell in fine_histograms[cell.group]
                        if cell.low <= subcell.low <= cell.high
                    ],
                    rank,
                )

    def interpolate(group: tuple, position: float) -> float:
        lower, upper = (
            rank_locations[group, rank][0].low
            for rank in (math.floor(position), math.ceil(position))
        )
        return lower + (upper - lower) * (position % 1)

    return {
        group: [interpolate(group, position) for position in target_positions[group]]
        for group in target_positions
    }


def _key_fields(values_df: DataFrame) -> list[str]:
    return [f"{name} {dtype}" for name, dtype in values_df.dtypes if name != "value"]


def _magnitude_bucket(name: str) -> Column:
    return F.floor(F.log2(F.abs(name)) * _CELLS_PER_OCTAVE)


def _collect_histograms(
    values_df: DataFrame, keys: list[str], *cell_exprs: Column
) -> dict[tuple, list[_HistogramCell]]:
    """Collect the non-empty histogram cells of each group."""
    cell_stats = values_df.groupBy(*keys, *cell_exprs).agg(
        F.min("value"), F.max("value"), F.count("*")
    )
    histograms = defaultdict(list)
    for row in cell_stats.collect():
        group = row[: len(keys)]
        histograms[group].append(_HistogramCell(group, *row[-3:]))
    return histograms


def _filter_to_cells(
    values_df: DataFrame, keys: list[str], cells: set[_HistogramCell]
) -> DataFrame:
    """Keep the values within ``cells`` (at most two cells per target position), adding each cell's bounds and size."""
    schema = ", ".join(
        [*_key_fields(values_df), "_low double, _high double, _size bigint"]
    )
    bounds_df = create_local_dataframe(
        values_df.sparkSession, [(*group, *stats) for group, *stats in cells], schema
    )
    # Almost no values match, and a single integer join key is by far the fastest to probe.
    bounds_df = bounds_df.withColumn(
        "_coarse", F.xxhash64(*keys, _magnitude_bucket("_low"))
    ).drop(*keys)
    candidates_df = values_df.withColumn(
        "_coarse", F.xxhash64(*keys, _magnitude_bucket("value"))
    ).join(F.broadcast(bounds_df), "_coarse")
    return candidates_df.where("value BETWEEN _low AND _high")


def _locate(cells: list[_HistogramCell], rank: int) -> tuple[_HistogramCell, int]:
    """Return the cell containing ``rank`` and the rank within it. A first or last rank narrows it to that value."""
    for cell in sorted(cells):
        if rank < cell.size:
            low = cell.high if rank == cell.size - 1 else cell.low
            high = cell.low if rank == 0 else cell.high
            return cell._replace(low=low, high=high), rank
        rank -= cell.size
    raise RuntimeError("The values changed between two scans")
