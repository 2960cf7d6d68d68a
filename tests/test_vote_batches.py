"""Tests for the Arrow batch size limit used when passing large random forest records to Python."""

import pyarrow as pa
import pytest
from tiercraft.session import limit_arrow_batch_size

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def measure_max_batch_rows(spark):
    """Return the row count of the largest Arrow batch for an input of 20 rows of 1 MB each."""
    df = spark.range(20, numPartitions=1).selectExpr(
        "binary(repeat('x', 1000000)) AS value"
    )
    sizes_df = df.mapInArrow(
        lambda batches: (pa.record_batch({"size": [len(batch)]}) for batch in batches),
        "size long",
    )
    return max(sizes_df.collect()).size


@pytest.mark.parametrize("limit", [None, "1000"])
def test_session_batch_limit_is_preserved_after_failure(spark, limit):
    session = spark.newSession()
    if limit:
        session.conf.set(ARROW_BATCH_BYTES_KEY, limit)
    with pytest.raises(InterruptedError), limit_arrow_batch_size(session):
        assert limit in (None, session.conf.get(ARROW_BATCH_BYTES_KEY))
        raise InterruptedError
    assert session.conf.get(ARROW_BATCH_BYTES_KEY, None) == limit
