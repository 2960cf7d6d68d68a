import heapq
import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    split_words,
)
from tiercraft.llm import jobs, mixing
from tiercraft.llm.mixing import apportion, apply_mix_plan, plan_mix


def reference_apportionment(votes, total_seats):
    seats = [0] * len(votes)
    heap = [(-n, party) for party, n in enumerate(votes) if n]
    heapq.heapify(heap)
    for _ in range(total_seats if heap else 0):
        party = heap[0][1]
        seats[party] += 1
        heapq.heapreplace(heap, (-votes[party] / (2 * seats[party] + 1), party))
    return seats


def sum_by_source(plan, value_fn):
    totals = Counter()
    for row in plan.values():
        totals[row["source"]] += value_fn(row)
    return totals


def test_apportionment_matches_sequential_sainte_lague(spark):
    rng = random.Random(1)
    elections = [
        ([53, 24, 23], 7),
        ([5, 5, 5], 4),
        ([0, 0], 3),
        ([1000, *[1] * 30], 500),
    ]
    for n_parties in range(1, 40):
        elections.append(
            (
                [rng.choice([0, 3, 9, rng.randrange(900)]) for _ in range(n_parties)],
                rng.randrange(200),
            )
        )
    rows = [
        (i, party, n, total_seats)
        for i, (votes, total_seats) in enumerate(elections)
        for party, n in enumerate(votes)
    ]
    result_df = apportion(
        spark.createDataFrame(rows, ["no", "party", "votes", "house"]),
        ["no"],
        "party",
        "votes",
        "house",
    )
    expected = [
        seats for election in elections for seats in reference_apportionment(*election)
    ]
    assert expected[:6] == [3, 2, 2, 2, 1, 1]
    assert [row.seats for row in result_df.orderBy("no", "party").collect()] == expected


def test_excess_from_capped_sources_is_redistributed_by_weight(spark):
    # In code-point order, sources B, a, b, é and null get weights 1, 2, 3, 1 and 2. The budget is 1,000 words.
    sizes = {"B": 800, "a": 10, "b": 100, "é": 0, None: 90}
    docs = documents(
        spark, [prose(n, n) for n in sizes.values()], dict(enumerate(sizes))
    )
    plan = collect_by_doc_id(plan_mix(docs, (1, 2, 3)))
    assert {row["source"]: row["target"] for row in plan.values()} == {
        "B": 400,
        "a": 30,
        "b": 300,
        "é": 0,
        None: 270,
    }
    assert [plan[doc_id]["taken"] for doc_id in range(5)] == [400, 30, 300, 0, 270]


def test_skewed_source_mix_meets_targets_and_is_deterministic_per_seed(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(30_000, 0),
        *(prose(200 + i % 3 * 100, i) for i in range(900)),
    ]
    sources = {
        doc_id: "hot" if doc_id % 10 else f"cold{doc_id % 20}"
        for doc_id in range(3, len(texts))
    }
    docs = documents(spark, texts, sources)
    weights = {"hot": 10, "cold0": 1, "cold10": 0.25}
    plan_df = plan_mix(docs, weights)
    plan = collect_by_doc_id(plan_df)
    assert [plan[doc_id]["size"] for doc_id in range(len(texts))] == [
        len(split_words(text)) for text in texts
    ]
    assert all(0 <= row["taken"] <= 3 * row["size"] for row in plan.values())
    targets = {row["source"]: row["target"] for row in plan.values()}
    assert targets[None] == 0 and targets["hot"] == pytest.approx(
        40 * targets["cold10"]
    )
    assert sum_by_source(plan, lambda row: row["taken"]) == pytest.approx(
        targets, abs=50
    )
    assert all(
        abs(row["copies"] * row["size"] - row["taken"]) <= row["size"]
        for row in plan.values()
    )
    assert (
        collect_by_doc_id(plan_mix(docs.repartition(7), weights))
        == plan
        != collect_by_doc_id(plan_mix(docs, weights, seed=7))
    )

    mixed_df = apply_mix_plan(docs, plan_df)
    assert mixed_df.columns == docs.columns
    assert Counter((row.doc_id, row.text) for row in mixed_df.collect()) == Counter(
        {(doc_id, texts[doc_id]): row["copies"] for doc_id, row in plan.items()}
    )


def reference_targets(sizes, weights):
    """Allocate the word budget by weight, redistributing the excess until no source exceeds its cap."""
    targets = {}
    while True:
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(uncapped.values())
        capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * uncapped[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | {
                source: scale * weight for source, weight in uncapped.items()
            }
        targets |= capped


def test_rounding_keeps_each_source_within_half_a_document_of_target(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "_LEAST_SHARD_WORDS", 300)
    rng = random.Random(0)
    texts = ["a " * rng.randrange(40, 100) for _ in range(1_500)]
    sources = {
        doc_id: f"source{min(int(rng.expovariate(0.5)), 9)}"
        for doc_id in range(len(texts))
    }
    plan = collect_by_doc_id(plan_mix(documents(spark, texts, sources), (1, 2, 3)))
    sizes = sum_by_source(plan, lambda row: row["size"])
    targets = reference_targets(
        sizes, {source: 1 + i % 3 for i, source in enumerate(sorted(sizes))}
    )
    assert {row["source"]: row["target"] for row in plan.values()} == pytest.approx(
        targets
    )
    assert sum_by_source(plan, lambda row: row["taken"]) == pytest.approx(
        targets, abs=1
    )
    assert sum_by_source(
        plan, lambda row: row["copies"] * row["size"]
    ) == pytest.approx(targets, abs=51)


def test_small_source_meets_target_under_extreme_skew(spark):
    texts = [prose(100, 0), prose(10, 1), *["a " * 100_000] * 63]
    docs = documents(
        spark, texts, {1: "unwanted"} | dict.fromkeys(range(2, len(texts)), "large")
    )
    plan = collect_by_doc_id(plan_mix(docs, {"large": 1, None: 1}))
    assert [
        (plan[i]["target"], plan[i]["taken"], plan[i]["copies"]) for i in (0, 1)
    ] == [(300, 300, 3), (0, 0, 0)]
    assert (
        sum_by_source(plan, lambda row: row["taken"])["large"]
        == plan[2]["target"]
        == 6_299_810
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_tables_without_words(spark, texts):
    rows = plan_mix(documents(spark, texts), (1, 2)).collect()
    assert [(row.target, row.taken) for row in rows] == [(0, 0)] * len(texts)


def test_job_meets_targets_without_arrow_udfs(spark, small_dir):
    plan_df = jobs.source_mix(spark, small_dir)
    plan = collect_by_doc_id(plan_df)
    targets = {row["source"]: row["target"] for row in plan.values()}
    assert sum(targets.values()) == pytest.approx(
        sum(row["size"] for row in plan.values())
    )
    assert sum_by_source(plan, lambda row: row["taken"]) == pytest.approx(
        targets, rel=0.005
    )
    assert "Arrow" not in plan_df._jdf.queryExecution().executedPlan().toString()
