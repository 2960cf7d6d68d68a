from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support import records
from tiercraft.llm.manifest import (
    FIELDS,
    TreeShape,
    build_manifest,
    compute_root_from_proof,
    leaf_digest,
)

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def reference_leaf_digest(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(nodes, fan_out):
    """Return the Merkle root of the given digests and an inclusion proof for each."""
    positions, proofs = range(len(nodes)), [[] for _ in nodes]
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for position, proof in zip(positions, proofs):
            siblings = enumerate(groups[position // fan_out])
            proof.append(
                "".join(
                    "*" if i == position % fan_out else node for i, node in siblings
                )
            )
        nodes, positions = [digest(*group) for group in groups], [
            position // fan_out for position in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows, fan_out=3):
    def sort_key(row):
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            reference_leaf_digest(row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    trees = [
        reference_merkle_tree([reference_leaf_digest(row) for row in group], fan_out)
        for group in source_groups
    ]
    root, outer_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fan_out
    )
    return [
        {
            "doc_id": row[0],
            "source": row[1],
            "leaf": reference_leaf_digest(row),
            "subroot": subroot,
            "root": root,
        }
        | {"proof": inner + outer, "folded_root": root, "verified": True}
        for group, (subroot, inner_proofs), outer in zip(
            source_groups, trees, outer_proofs
        )
        for row, inner in zip(group, inner_proofs)
    ]


def make_skewed_rows():
    # The last two sources sort in the opposite order under UTF-16.
    sizes = {
        None: 2,
        "": 1,
        "a": 3,
        "b": 4,
        "c": 9,
        "d": 10,
        "hot": 83,
        "Z": 27,
        "é": 28,
        "～": 1,
        "😀": 2,
    }
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [
        (
            i * 37 % 1009 - 500,
            source,
            ("en", None)[i % 2],
            (i, None, -1)[i % 3],
            EDGE_CASE_TEXTS[i % 7],
        )
        for i, source in enumerate(sources)
    ]
    id_edge_cases = [
        (None, "b", "en", 1, "no id"),
        (2**62 + 1, "b", "-", 0, "-"),
        (rows[30][0], "hot", None, 2, "same id"),
    ]
    return rows + id_edge_cases + [rows[40]] * 4


def table(spark, rows):
    conflicting_columns = [
        f"0 AS {name}"
        for name in (
            "digest",
            "tree",
            "place",
            "width",
            "block",
            "root",
            "proof",
            "received",
        )
    ]
    return spark.createDataFrame(rows, SCHEMA).selectExpr("*", *conflicting_columns)


def assert_manifest_matches_reference(spark, rows, shape):
    actual = records(build_manifest(table(spark, rows), shape=shape))
    assert sorted(actual, key=repr) == sorted(
        reference_manifest(rows, shape.fan_out), key=repr
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "shape", [TreeShape(), TreeShape(3, 1), TreeShape(3, 2), TreeShape(2, 3)]
)
def test_manifest_matches_reference_for_any_superblock_size(spark, shape):
    assert_manifest_matches_reference(spark, make_skewed_rows(), shape)


def test_manifest_matches_reference_without_broadcast_joins(spark, no_broadcasts):
    assert_manifest_matches_reference(spark, make_skewed_rows(), TreeShape(3, 4))


def test_single_leaf_is_the_root(spark):
    (row,) = records(build_manifest(table(spark, [(12, None, "fr", 2, "é\n")])))
    assert (
        row["leaf"]
        == row["subroot"]
        == row["root"]
        == row["folded_root"]
        == digest("2:12-2:fr1:23:é\n")
    )
    assert row["proof"] == []


def test_empty_table_produces_empty_manifest(spark):
    manifest = build_manifest(table(spark, []))
    assert manifest.collect() == [] and manifest.columns[2:5] == [
        "leaf",
        "subroot",
        "root",
    ]


def test_only_modified_rows_fail_verification(spark):
    # Deliberately corrupt the copy: null out a text, replace a null with an empty string and append a space.
    docs = table(
        spark,
        [(i, "ab"[i % 2], "en", 4, None if i == 5 else f"text {i}") for i in range(30)],
    )
    corruption_expr = "CASE doc_id WHEN 3 THEN NULL WHEN 5 THEN '' WHEN 29 THEN text || ' ' ELSE text END"
    docs = docs.withColumn("copy", F.expr(corruption_expr))
    manifest = build_manifest(docs, received={"text": "copy"})
    recomputed_root = compute_root_from_proof(leaf_digest(*FIELDS[:-1], "copy")).alias(
        "refolded"
    )
    result = manifest.join(docs.select(*FIELDS, "copy"), ["doc_id", "source"])
    result = records(
        result.select("doc_id", "verified", "folded_root", recomputed_root), "doc_id"
    )
    assert [row["doc_id"] for row in result if not row["verified"]] == [3, 5, 29]
    assert len(result) == 30 and all(
        row["folded_root"] == row["refolded"] for row in result
    )


@pytest.mark.parametrize("shape", [(1, 8), (3, 0)])
def test_rejects_degenerate_tree_shapes(shape):
    with pytest.raises(ValueError):
        TreeShape(*shape)
