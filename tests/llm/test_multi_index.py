import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tiercraft.llm import jobs, multi_index
from tiercraft.llm.multi_index import Codebooks, MultiIndex, find_neighbours


def embeddings(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return df.selectExpr(
        "*",
        *(
            f"'x' AS {name}"
            for name in ("vector", "cell", "block", "score", "query_id")
        ),
    )


def brute_force_knn(vectors, query_id, k):
    return sorted(
        (math.dist(vectors[query_id], vector), vec_id)
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    )[:k]


def neighbours_by_query(result_df):
    neighbours = defaultdict(list)
    for row in result_df.orderBy("query_id", "rank").collect():
        neighbours[row.query_id].append(
            (pytest.approx(row.score, rel=1e-12), row.vec_id)
        )
        assert row.rank == len(neighbours[row.query_id])
    return neighbours


def recall_at_k(neighbours, vectors, k):
    retrieved = {
        (query_id, vec_id)
        for query_id, hits in neighbours.items()
        for _, vec_id in hits
    }
    return np.mean(
        [
            (query_id, vec_id) in retrieved
            for query_id in neighbours
            for _, vec_id in brute_force_knn(vectors, query_id, k)
        ]
    )


def test_traverse_visits_each_cell_once_in_distance_order():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(7, 3)), rng.normal(size=(5, 2)))
    query = rng.normal(size=5)
    distances = [
        math.dist(query, [*a, *b]) for a in codebooks.first for b in codebooks.second
    ]
    assert list(codebooks.traverse(query)) == np.argsort(distances).tolist()


def test_exhaustive_search_is_exact_with_ties_skew_and_invalid_rows(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "_GROUP_QUERIES", 8)
    rng = np.random.default_rng(1)
    vectors = {
        vec_id: rng.normal(size=5).tolist() if vec_id % 3 else [1.0] * 5
        for vec_id in range(300)
    }
    invalid_vectors = [
        None,
        [],
        [0.0] * 5,
        [0.0] * 4,
        *([1.0] * 4 + [value] for value in (None, math.nan, -math.inf)),
    ]
    rows = [
        *vectors.items(),
        (10, vectors[10]),
        (None, [2.0] * 5),
        *zip(range(1000, 1070, 10), invalid_vectors),
    ]
    df = embeddings(spark, rows)
    index = MultiIndex.build(df, sample_rows=100, block_rows=20)
    assert (
        index.sizes.sum() == 300
        and index.entries.groupBy("block").count().where("count > 45").count() == 0
    )
    result_df = index.search(df.where("vec_id % 10 = 0"), 6)
    assert neighbours_by_query(result_df) == {
        query_id: brute_force_knn(vectors, query_id, 6)
        for query_id in range(0, 300, 10)
    }


def test_clustered_vectors_reach_high_recall_with_few_candidates(spark):
    rng = np.random.default_rng(2)
    vectors = dict(
        enumerate(
            (
                rng.normal(size=(30, 16)).repeat(100, 0)
                + rng.normal(0, 0.2, (3000, 16))
            ).tolist()
        )
    )
    df = embeddings(spark, list(vectors.items()))
    index = MultiIndex.build(df)
    queries = df.where("vec_id % 70 = 0")
    assert (
        recall_at_k(
            neighbours_by_query(index.search(queries, 10, candidates=200)), vectors, 10
        )
        >= 0.95
    )
    tuned_df = index.search_to_recall(queries)
    assert (
        recall_at_k(neighbours_by_query(tuned_df), vectors, 10) >= 0.9
        and tuned_df.first().reranked_share < 0.04
    )


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    vectors_1d = {0: [1.0], 1: [4.0]}
    vectors_2d = {2: [1.0, 1.0], 3: [1.0, 2.0], 4: [5.0, 5.0]}
    df = embeddings(spark, list((vectors_1d | vectors_2d).items()))
    assert neighbours_by_query(find_neighbours(df, df)) == {
        query_id: brute_force_knn(vectors, query_id, 10)
        for vectors in (vectors_1d, vectors_2d)
        for query_id in vectors
    }
    with pytest.raises(ValueError, match="same length"):
        MultiIndex.build(df)


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "vectors", [{}, {0: [1.0, 2.0]}, {0: [1.0], 1: [3.0], 2: [-1.0]}]
)
def test_handles_fewer_than_k_vectors(spark, vectors):
    df = embeddings(spark, list(vectors.items()))
    expected = {
        query_id: brute_force_knn(vectors, query_id, 10)
        for query_id in vectors
        if len(vectors) > 1
    }
    assert neighbours_by_query(find_neighbours(df, df)) == expected


def test_job_meets_recall_target_and_reports_measured_recall(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/embeddings.parquet")
    vectors = dict(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    result_df = jobs.nearest_neighbours(spark, medium_dir)
    neighbours = neighbours_by_query(result_df)
    assert {query_id: len(hits) for query_id, hits in neighbours.items()} == {
        vec_id: 10 for vec_id in vectors if vec_id % 100 == 0
    }
    assert (
        0.9
        <= recall_at_k(neighbours, vectors, 10)
        == pytest.approx(result_df.first().measured_recall)
    )
