from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, split_words
from tiercraft.llm.arrays import HashTable, slice_by_bytes
from tiercraft.llm.components import connected_components
from tiercraft.llm.frames import (
    bounded_sample,
    join_skewed,
    skew_aware_lookup,
    deduplicate_by_key,
    salt,
)
from tiercraft.llm.words import Words
from tiercraft.storage import Scratch


@settings(deadline=None)
@given(
    st.lists(
        st.none()
        | st.text("aAbé\x00 \t\n\x0b\x1c", max_size=40)
        | st.text("ab", max_size=30)
    ),
    st.booleans(),
)
def test_word_split_matches_regex_and_hashes_are_one_to_one(texts, lower):
    texts += EDGE_CASE_TEXTS
    words = Words.split(pa.array(["skipped", *texts])[1:], lower)
    expected = [word for text in texts for word in split_words(text, lower)]
    assert words.strings(np.arange(len(expected))).to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@given(
    st.sets(st.integers(0, 2**64 - 1) | st.integers(0, 9)),
    st.lists(st.integers(0, 2**64 - 1)),
)
def test_hash_table_matches_dict(keys, extra_keys):
    index_by_key = {key: i for i, key in enumerate(keys)}
    lookup_keys = [*keys, *extra_keys, 0]
    table = HashTable.of(np.array(list(index_by_key), np.uint64))
    assert table.get(np.array(lookup_keys, np.uint64)).tolist() == [
        index_by_key.get(key, -1) for key in lookup_keys
    ]


def test_slice_by_bytes_covers_all_texts_without_splitting():
    assert list(slice_by_bytes(pa.array(["aa", "bb", "c" * 9, "", "d"]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_deduplicate_by_key_keeps_one_row_per_id(spark):
    rows = [(1, "a", {"k": 1}), (1, "b", None), (None, "c", None), (2, None, None)]
    deduplicated_df = deduplicate_by_key(
        spark.createDataFrame(rows, ["doc_id", "text", "row"])
    )
    assert sorted(map(tuple, deduplicated_df.collect())) == [
        (1, "b", None),
        (2, None, None),
    ]


def test_skew_aware_lookup_spreads_hot_key_across_partitions(spark, no_broadcasts):
    df = spark.range(0, 3000, 1, 6).selectExpr("id", "IF(id % 3 = 0, -1, id) AS key")
    joined_df = skew_aware_lookup(
        df, df.groupBy("key").count(), "key", "count"
    ).selectExpr("*", "spark_partition_id() AS task")
    result = joined_df.toPandas()
    assert sorted(result["id"]) == list(range(3000))
    assert result[result["key"] == -1]["task"].value_counts().max() < 200


def test_salt_splits_hot_key_and_replicates_only_its_lookup_row(spark):
    df = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, -1, id) AS key")
    lookup_df = spark.createDataFrame([(-1,), (1,), (3,)], "key long")
    with Scratch() as scratch:
        salted, replicated = (
            Counter(side["key", "salt"].collect())
            for side in salt(df, lookup_df, "key", 100, scratch)
        )
    assert salted.total() == 3000 and max(salted.values()) < 150
    assert replicated == Counter(
        [*((-1, salt_value) for salt_value in range(10)), (1, 0)]
    )


def test_salted_join_matches_unsalted_join(spark, no_broadcasts):
    df = spark.range(300).selectExpr(
        "id DIV 2 AS id", "IF(id % 3 = 0, -1, nullif(id, 7)) AS key"
    )
    lookup_df = spark.createDataFrame(
        [(-1, "a"), (-1, "b"), (1, "c"), (3, "d"), (None, "e")], "key long, name string"
    )
    with Scratch() as scratch:
        assert Counter(join_skewed(df, lookup_df, "key", scratch).collect()) == Counter(
            df.join(lookup_df, "key").collect()
        )


def test_bounded_sample_is_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(spark.range(0, 9000, 1, n), 50, "id", seed=1).collect()
        for n in (1, 5)
    )
    assert first == second and len(first) == 50


def test_connected_components_handles_paths_stars_and_cycles(spark):
    path = np.random.default_rng(0).permutation(60).tolist()
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 140)),
        (300, 300),
        (-5, 400),
        (400, -5),
    ]
    with Scratch() as scratch:
        components = dict(
            connected_components(spark.createDataFrame(edges), scratch).collect()
        )
    assert components == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 140), 200], 100
    ) | {400: -5}
