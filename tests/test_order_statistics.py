"""Tests for quantiles, ranks and row numbers, using NumPy and pandas as references."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import records
from tiercraft.operators.ordering import with_row_number
from tiercraft.operators.quantiles import compute_quantiles, values_at_positions
from tiercraft.operators.reshape import melt
from tiercraft.plans import scoring
from tiercraft.session import create_local_dataframe

QUANTILE_LEVELS = (0, 0.001, 0.25, 1 / 3, 0.5, 0.75, 0.99, 1)


@pytest.fixture(scope="module")
def table():
    rng, n = np.random.default_rng(0), 30_000
    return pd.DataFrame(
        {
            "row_id": np.arange(n),
            "smooth": rng.normal(size=n),
            "hot": np.where(rng.random(n) < 0.4, 0.0, rng.normal(size=n).round(3)),
            "narrow": 1e9 + rng.random(n) * 1e-3,
            "gappy": rng.choice(
                [math.nan, math.inf, -math.inf, -0.0, 0.0, 1.0, math.nextafter(1, 2)], n
            ),
            "vast": rng.choice([-1, 1], n) * 10 ** rng.uniform(-320, 300, n),
            "constant": np.full(n, 0.1),
        }
    )


def finite_values(pdf):
    return pdf.set_index("row_id").replace([math.inf, -math.inf], math.nan)


@pytest.mark.side_by_side
@pytest.mark.parametrize("fine_cells", [2048, 16])
def test_quantiles_are_exact(spark, table, fine_cells):
    expected = finite_values(table)
    long_df = melt(spark.createDataFrame(table).repartition(7), list(expected))
    actual = values_at_positions(
        long_df, lambda n: [level * (n - 1) for level in QUANTILE_LEVELS], fine_cells
    )
    for name in expected:
        np.testing.assert_allclose(
            actual[(name,)],
            expected[name].quantile(QUANTILE_LEVELS),
            rtol=1e-15,
            atol=1e-15,
        )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.floats(-1e6, 1e6) | st.sampled_from([0.0, 1.0]), min_size=1, max_size=30
    )
)
def test_quantiles_match_numpy_on_small_inputs(spark, values):
    df = create_local_dataframe(
        spark, [("x", value) for value in values], "name string, value double"
    )
    (actual,) = records(compute_quantiles(df, low=0.25, high=0.99))
    assert [actual["low"], actual["high"]] == pytest.approx(
        np.quantile(values, [0.25, 0.99]), abs=1e-9
    )


def test_approx_percentile_scores_are_within_tolerance(spark, medium_dir):
    exact, estimated = (
        query(spark, medium_dir).toPandas().set_index("row_id").sort_index()
        for query in (scoring.percentile_dimensions, scoring.approx_percentile_score)
    )
    np.testing.assert_allclose(estimated, exact, rtol=0, atol=0.005)


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(600_000).selectExpr("id", "xxhash64(id) AS draw")
    numbered_df = with_row_number(df, ["draw"], "place")
    assert len(numbered_df.inputFiles()) > 1
    assert numbered_df.toPandas().sort_values("draw").place.tolist() == list(
        range(1, 600_001)
    )
