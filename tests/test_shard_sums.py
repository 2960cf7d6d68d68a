"""Tests for aggregating results across shards."""

import numpy as np

from tests.test_models import make_concentric_rings
from tiercraft.ml.shards import Sharding, sharded


def test_sum_over_shards_collects_single_result_to_driver(spark, monkeypatch):
    rdd_class = type(spark.sparkContext.emptyRDD())
    collected = []
    original_collect = rdd_class.collect

    def spy_collect(rdd):
        collected.append(original_collect(rdd))
        return collected[-1]

    with sharded(
        make_concentric_rings(spark, 240, 0).selectExpr("*", "1 AS fold_no"),
        Sharding(most_rows=20),
    ) as shards:
        monkeypatch.setattr(rdd_class, "collect", spy_collect)
        assert shards.n_shards == 12
        assert shards.sum(
            lambda blocks: (np.sum(block.row_id) for block in blocks)
        ) == sum(range(240))
    assert list(map(len, collected)) == [1]
