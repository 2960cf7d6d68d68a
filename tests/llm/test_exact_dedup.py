import hashlib
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    split_words,
)
from tiercraft.llm.binary_fuse import BinaryFuseFilter
from tiercraft.llm.exact_dedup import (
    Snapshot,
    get_duplicate_groups,
    find_exact_duplicates,
    ingest_batch,
)

LONG_TEXT = prose(40_000, 1)
TEXTS = [
    *EDGE_CASE_TEXTS,
    LONG_TEXT,
    LONG_TEXT + " ",
    LONG_TEXT + ".",
    "a b",
    "a\tb",
    "ab",
    "a b",
    "A b",
    *["😀  é"] * 60,
]
TEXTS += [prose(5, i % 70) + " " * (i % 3) for i in range(150)]


def reference_duplicate_groups(texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups["".join(split_words(text))].append(doc_id)
    expected = {}
    for content, ids in groups.items():
        keep_id, digest = (
            min(ids, key=lambda i: (-len(texts[i] or ""), i)),
            hashlib.sha256(content.encode()).digest(),
        )
        expected |= {
            i: {
                "keep_id": keep_id,
                "group_size": len(ids),
                "kept": i == keep_id,
                "digest": digest,
            }
            for i in ids
        }
    return expected


@pytest.mark.parametrize("n_keys", [0, 1, 2, 11, 1_000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(n_keys):
    keys = np.arange(n_keys + 100_000, dtype=np.uint64)
    fuse_filter = BinaryFuseFilter.build(np.tile(keys[:n_keys], 2))
    assert fuse_filter.may_contain(keys[:n_keys]).all()
    assert 0.002 < fuse_filter.may_contain(keys[n_keys:]).mean() < 0.006
    assert fuse_filter.cells.nbytes <= 1.2 * n_keys + 300


def test_duplicate_groups_match_reference(spark):
    assert collect_by_doc_id(
        find_exact_duplicates(documents(spark, TEXTS))
    ) == reference_duplicate_groups(dict(enumerate(TEXTS)))


def test_more_batches_smaller_filters_and_shuffle_joins_preserve_results(
    spark, no_broadcasts
):
    result_df = find_exact_duplicates(
        documents(spark, TEXTS, untidy=False), batches=3, filter_keys=3
    )
    assert collect_by_doc_id(result_df) == reference_duplicate_groups(
        dict(enumerate(TEXTS))
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("texts", [{}, {5: None}])
def test_empty_batches(spark, texts):
    assert collect_by_doc_id(
        find_exact_duplicates(documents(spark, texts))
    ) == reference_duplicate_groups(texts)


def test_ingest_batch_deduplicates_against_stored_snapshot_by_content(spark, tmp_path):
    old_texts = {1: "same text", 2: "old"}
    new_texts = {3: "same  text", 4: "new", 5: "n e w"}
    ingest_batch(documents(spark, old_texts), [], f"{tmp_path}/first")
    first = Snapshot.load(spark, f"{tmp_path}/first")
    second = ingest_batch(documents(spark, new_texts), [first], f"{tmp_path}/second")
    assert collect_by_doc_id(
        get_duplicate_groups([first, second])
    ) == reference_duplicate_groups(old_texts | new_texts)
    with pytest.raises(AnalysisException, match="already exists"):
        ingest_batch(documents(spark, new_texts), [], f"{tmp_path}/first")

    # Simulate a hash collision: keep the snapshot's digests but replace its content.
    colliding = replace(first, rows=first.rows.withColumn("content", F.lit(b"other")))
    third = ingest_batch(documents(spark, new_texts), [colliding], f"{tmp_path}/third")
    assert sorted(row.class_id for row in third.buckets.collect()) == [3, 4]
