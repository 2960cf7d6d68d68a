from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, run_sql, read_texts
from tests.support import assert_same_rows, records
from tiercraft.cli import find_jobs
from tiercraft.llm import jobs
from tiercraft.plain_sql import has_plain_sql, load_plain_sql
from tiercraft.storage import materialize


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "job", [job for name, job in find_jobs(jobs).items() if has_plain_sql(name)]
)
def test_job_matches_reference_sql(spark, medium_dir, job):
    assert_same_rows(
        records(job(spark, medium_dir)),
        run_sql(medium_dir, load_plain_sql(job.__name__)),
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # "zorpster" is a synthetic toxic term used for this test.
    texts = {
        doc_id: prose(80, doc_id) + " zorpster zorpster" * (doc_id < 30)
        for doc_id in range(120)
    }
    texts |= {200: texts[50] + "\n", 201: texts[51] + " more", 202: prose(20_000, 202)}
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 300))
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < 30)) for doc_id in range(120)], "doc_id long, toxic int"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    input_df = docs = documents(
        spark,
        texts,
        {doc_id: "a" if doc_id == 202 else "b" for doc_id in texts if doc_id < 303},
    )
    id_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_df.columns
        docs = materialize(stage(spark, docs, str(tmp_path)))
        id_counts[name] = Counter(row.doc_id for row in docs.select("doc_id").collect())

    assert id_counts["toxicity"] == Counter(
        [*(doc_id for doc_id in texts if doc_id >= 30), 306, None]
    )
    assert id_counts["toxicity"] - id_counts["exact_dedup"] == Counter(
        [50, 300, 301, 306, None]
    )
    assert id_counts["exact_dedup"] - id_counts["near_dedup"] == Counter([201])
    assert set(id_counts["source_mix"]) <= set(id_counts["near_dedup"]) - {302}
    assert id_counts["source_mix"][303] == 3 and {
        id_counts["source_mix"][doc_id] for doc_id in range(52, 120)
    } == {2, 3}
    assert (
        id_counts["sentencepiece"] == id_counts["source_mix"]
        and docs.where("NOT round_trip").count() == 0
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_pipeline_output_has_no_near_duplicates(spark, small_dir):
    encoded_counts = Counter(
        row.doc_id
        for row in corpus_pipeline.run(spark, small_dir).where("round_trip").collect()
    )
    components = run_sql(small_dir, load_plain_sql("near_copies"))
    docs_per_component = Counter(
        row["component_id"] for row in components if row["doc_id"] in encoded_counts
    )
    assert len(encoded_counts) > len(read_texts(small_dir)) / 3
    assert max(docs_per_component.values()) == 1 and max(encoded_counts.values()) <= 3
