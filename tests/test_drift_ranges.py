"""Tests that the Kolmogorov-Smirnov distance is exact regardless of range partitioning."""

import numpy as np
import pandas as pd

from tests.test_follow_up_jobs import expected_drift
from tiercraft.operators import drift


def test_values_are_shuffled_in_packed_ranges(spark, monkeypatch):
    rng = np.random.default_rng(0)
    shuffled_rows = []
    original_ks_distances = drift._ks_distances
    train, new = (
        pd.DataFrame(
            {
                "smooth": rng.normal(shift, size=size),
                "crowded": rng.normal(shift, size=size).clip(0),
            }
        )
        for shift, size in ((0, 6_000), (0.1, 2_000))
    )

    def spy_ks_distances(packed_df):
        shuffled_rows.extend(packed_df.select("part").collect())
        return original_ks_distances(packed_df)

    monkeypatch.setattr(drift, "_ks_distances", spy_ks_distances)
    monkeypatch.setattr(drift, "_ROWS_PER_RANGE", 1_000)
    report_df = drift.feature_drift(
        *(spark.createDataFrame(pdf).coalesce(2) for pdf in (train, new)), list(train)
    )
    assert {row.feature_name: row[1:] for row in report_df.collect()} == {
        name: expected_drift(train[name], new[name]) for name in train
    }
    assert len(set(shuffled_rows)) == 8 and len(shuffled_rows) <= 2 * 8 * 4
