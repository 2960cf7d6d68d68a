import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    read_texts,
)
from tiercraft.llm import jobs
from tiercraft.llm.token_counts import count_tokens

TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's<|endoftext|>a <|startoftext|> <|ENDOFTEXT|> test, 12345... we'll 'S",
    "a\u0085b c   ᄀ ᅡ",
    prose(30_000, 1),
    "tie tie tie",
]


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.tokenizer_file(jobs.COUNTING_TOKENIZER)


def library_counts(tokenizer_path, texts):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [len(encoding) for encoding in encodings]


@pytest.mark.side_by_side
@pytest.mark.parametrize("sizes", [{}, {"table_size": 3, "cache_slots": 5}])
def test_counts_match_tokenizers_library_for_any_table_and_cache_size(
    spark, vocabulary, sizes
):
    rows = [
        *enumerate(TEXTS),
        (len(TEXTS) - 1, TEXTS[-1]),
        (None, "a row without an id"),
    ]
    counts = library_counts(vocabulary, [text for _, text in rows])
    expected = [
        (doc_id, len((text or "").encode()), n_tokens)
        for (doc_id, text), n_tokens in zip(rows, counts)
    ]
    actual = count_tokens(documents(spark, TEXTS), vocabulary, **sizes).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_job_counts_tokens_for_every_document_without_shuffle(
    spark, medium_dir, vocabulary
):
    texts = read_texts(medium_dir)
    counts_df = jobs.token_counts(spark, medium_dir)
    expected = {
        doc_id: (n, n > 2048)
        for doc_id, n in zip(texts, library_counts(vocabulary, texts.values()))
    }
    assert {
        doc_id: (row["n_tokens"], row["over_limit"])
        for doc_id, row in collect_by_doc_id(counts_df).items()
    } == expected
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()


def test_multi_partition_input_runs_in_single_stage(spark, vocabulary):
    docs_df = spark.range(0, 120, 1, 12).selectExpr(
        "id AS doc_id", "'The word ' || id AS text"
    )
    sc = spark.sparkContext
    sc.setJobGroup("token counts", "")
    try:
        assert len(count_tokens(docs_df, vocabulary).collect()) == 120
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    (job_id,) = sc.statusTracker().getJobIdsForGroup("token counts")
    assert len(sc.statusTracker().getJobInfo(job_id).stageIds) == 1


@pytest.mark.side_by_side
@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_empty_table_and_blank_texts(spark, vocabulary, texts):
    actual = count_tokens(documents(spark, texts, untidy=False), vocabulary).collect()
    assert [row.n_tokens for row in actual] == [0] * len(texts)


def test_rejects_tokenizer_that_encodes_whitespace(spark):
    with pytest.raises(ValueError, match="white space"):
        count_tokens(
            documents(spark, ["a b"]), jobs.tokenizer_file("byte_bpe_50k.json")
        )
