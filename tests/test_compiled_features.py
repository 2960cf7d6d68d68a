"""Tests for preparing a training set in an externally created Spark session."""

import pytest

from tiercraft.ml import dataset
from tiercraft.operators.sampling import SPLIT_80_20

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


@pytest.mark.parametrize("own, expected", [(None, "8000"), ("20000", "20000")])
def test_prepare_uses_jit_method_limit_unless_already_configured(
    spark, monkeypatch, own, expected
):
    session = spark.newSession()
    observed_limits = []
    original_materialize = dataset.materialize
    session.conf.unset(HUGE_METHOD_LIMIT_KEY)
    if own:
        session.conf.set(HUGE_METHOD_LIMIT_KEY, own)

    def spy_materialize(df):
        observed_limits.append(session.conf.get(HUGE_METHOD_LIMIT_KEY))
        return original_materialize(df)

    monkeypatch.setattr(dataset, "materialize", spy_materialize)
    matrix_df = session.range(30).selectExpr(
        "id AS row_id", "id / 2 AS signal", "int(id % 3) AS developer_tier"
    )
    assert dataset.Dataset.prepare(matrix_df, SPLIT_80_20).scaler.n_rows == 24
    assert (
        observed_limits == [expected]
        and session.conf.get(HUGE_METHOD_LIMIT_KEY, None) == own
    )
