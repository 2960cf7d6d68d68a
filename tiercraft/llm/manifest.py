"""Build a Merkle manifest for a corpus: a root hash that commits to every row, and an inclusion proof for each row.

Each source has a Merkle tree over its rows, and the source roots (*subroots*) are the leaves of a top-level tree. A node
is the hex SHA-256 of its children's concatenated hex digests. Trees are partitioned into *superblocks*: subtrees of a
fixed height. The bottom-up pass reduces each superblock to one node of the next tier until a single node remains. The
top-down pass cogroups each superblock's nodes with the one row that holds the proof for its root. The task rebuilds the
subtree, combines the local siblings with that proof, and at the lowest tier recomputes the root from each proof. No task
holds more than one superblock, regardless of the size or number of sources, and neither texts nor per-row proofs are
shuffled.

A proof lists the siblings hashed together at each level, from the leaf up, with ``*`` marking the node's own position.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiercraft.llm.frames import skew_aware_lookup
from tiercraft.operators.ordering import with_row_number
from tiercraft.storage import Scratch, materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF_PLACEHOLDER = "*"
# ``place`` is a node's zero-based index among the ``width`` nodes of its ``tree`` in that tier.
_NODE_SCHEMA = "tree long, place long, width long, digest string"
_PATH_SCHEMA = "subroot string, root string, proof array<string>"


@dataclass(frozen=True)
class TreeShape:
    """Maximum children per node (``fan_out``) and superblock height (``block_levels``, which never affects digests)."""

    fan_out: int = 3
    block_levels: int = 8

    def __post_init__(self) -> None:
        if self.fan_out < 2 or self.block_levels < 1:
            raise ValueError(
                "A tree needs a fan-out of at least 2 and superblocks of at least one level"
            )

    @property
    def block_size(self) -> int:
        """Maximum number of nodes from one tier in a superblock."""
        return self.fan_out**self.block_levels

    def levels(self, block: pd.DataFrame) -> list[list[str]]:
        """Return a sorted superblock's digests by level, bottom-up. A lone node is hashed too, unless it is the root."""
        levels = [block["digest"].tolist()]
        width = block["width"].iat[0]
        while width > 1 and len(levels) <= self.block_levels:
            starts, width = range(0, len(levels[-1]), self.fan_out), -(
                -width // self.fan_out
            )
            levels.append(
                [
                    _sha256_hex("".join(levels[-1][start : start + self.fan_out]))
                    for start in starts
                ]
            )
        return levels

    def proofs(
        self, block: pd.DataFrame, parent_proof: Sequence[str]
    ) -> list[list[str]]:
        """Return the inclusion proof for each of a superblock's sorted nodes, given the proof for its root."""
        proofs = [list(parent_proof)]
        for level in reversed(self.levels(block)[:-1]):
            upper_proofs, proofs = proofs, []
            for i in range(len(level)):
                start = i - i % self.fan_out
                siblings = "".join(
                    [
                        *level[start:i],
                        PROOF_PLACEHOLDER,
                        *level[i + 1 : start + self.fan_out],
                    ]
                )
                proofs.append([siblings, *upper_proofs[i // self.fan_out]])
        return proofs


def leaf_digest(*fields: Column | str) -> Column:
    """Return the SHA-256 of the concatenated fields, each encoded as ``<UTF-8 length>:<text>``, or ``-`` if null."""
    texts = [
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    parts = [
        F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )
        for text in texts
    ]
    return F.sha2(F.concat(*parts), 256)


def compute_root_from_proof(leaf: Column, proof: Column | str = "proof") -> Column:
    """Recompute the root from a leaf and its stored proof, so rows can be verified without the rest of the corpus."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: F.sha2(F.replace(step, F.lit(PROOF_PLACEHOLDER), acc), 256),
    )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    received: Mapping[str, str] | None = None,
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Build the Merkle manifest for ``docs``, with one output row per input row.

    Returns ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root``, ``proof``, ``folded_root`` and ``verified``.

    Each leaf commits to a row's ``fields``. Leaves are sorted by ``doc_id`` within each source, and sources by their
    UTF-8 bytes. To verify a copy of the corpus, use ``received`` to map fields to the columns holding the copy's values.
    ``folded_root`` is then recomputed from the copy's leaf and the proof, and ``verified`` is whether it equals ``root``.

    Every row becomes a leaf, including duplicates. Null ids and sources sort first, and ties on ``doc_id`` are broken
    by leaf digest. Unlike in other operators, null and empty texts are distinct. Long texts are not truncated. A single
    leaf is its own root and has an empty proof, and an empty table produces an empty manifest.
    """
    received_fields = [(received or {}).get(name, name) for name in fields]
    digests = leaf_digest(*fields).alias("digest"), leaf_digest(*received_fields).alias(
        "received"
    )
    with Scratch() as scratch:
        # A unique tiebreaker lets range partitioning split even a long run of identical rows.
        hashed = docs.select(
            "doc_id",
            "source",
            *digests,
            F.monotonically_increasing_id().alias("serial"),
        )
        sort_keys = ["source", "doc_id", "digest", "received", "serial"]
        numbered = with_row_number(
            scratch.store(hashed), sort_keys, "row_no"
        ).withColumn("group", F.struct("source"))
        trees = numbered.groupBy("group").agg(
            F.min("row_no").alias("tree"), F.count("*").alias("width")
        )
        trees = materialize(trees)
        n_trees, max_width = trees.agg(
            F.count("*"), F.coalesce(F.max("width"), F.lit(0))
        ).first()
        leaves = skew_aware_lookup(numbered, trees, "group", "width").withColumn(
            "place", F.expr("row_no - tree")
        )

        *source_tiers, subroots = _build_upper_tiers(leaves, max_width, shape, scratch)
        ranked = with_row_number(
            subroots.selectExpr("tree AS owner", "digest"), ["owner"], "row_no"
        )
        top_leaves = ranked.selectExpr(
            "0L AS tree",
            "row_no - 1 AS place",
            f"{n_trees}L AS width",
            "digest",
            "owner",
        )
        *top_tiers, root = _build_upper_tiers(top_leaves, n_trees, shape, scratch)

        paths = root.selectExpr(
            "tree",
            "place",
            "digest AS subroot",
            "digest AS root",
            "array_repeat('', 0) AS proof",
        )
        paths = _propagate_paths([top_leaves, *top_tiers], paths, shape, scratch)
        paths = paths.selectExpr(
            "owner AS tree", "0L AS place", "digest AS subroot", "root", "proof"
        )
        paths = materialize(_propagate_paths(source_tiers, paths, shape, scratch))
    return _build_leaf_proofs(leaves.drop("group", "row_no", "serial"), paths, shape)


def _sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _group_by_superblock(nodes: DataFrame, shape: TreeShape) -> GroupedData:
    return nodes.withColumn("block", F.expr(f"place DIV {shape.block_size}")).groupBy(
        "tree", "block"
    )


def _group_paths_by_superblock(paths: DataFrame) -> GroupedData:
    return paths.select(
        "tree", F.col("place").alias("block"), "subroot", "root", "proof"
    ).groupBy("tree", "block")


def _build_upper_tiers(
    nodes: DataFrame, max_width: int, shape: TreeShape, scratch: Scratch
) -> list[DataFrame]:
    """Build and store the tiers above ``nodes``. The last tier holds the root of each tree."""

    def hash_block(block: pd.DataFrame) -> pd.DataFrame:
        digest = shape.levels(block.sort_values("place"))[-1]
        first_row = block.iloc[0]
        width = -(-first_row["width"] // shape.block_size)
        return pd.DataFrame(
            {
                "tree": first_row["tree"],
                "place": first_row["block"],
                "width": width,
                "digest": digest,
            }
        )

    tiers = [nodes.select("tree", "place", "width", "digest")]
    while max_width > 1 or len(tiers) == 1:
        tiers.append(
            scratch.store(
                _group_by_superblock(tiers[-1], shape).applyInPandas(
                    hash_block, _NODE_SCHEMA
                )
            )
        )
        max_width = math.ceil(max_width / shape.block_size)
    return tiers[1:]


def _with_paths(
    block: pd.DataFrame, parent_path: pd.DataFrame, shape: TreeShape
) -> pd.DataFrame:
    block = block.sort_values("place").drop(columns="block")
    parent = parent_path.iloc[0]
    proofs = pd.Series(shape.proofs(block, parent["proof"]), block.index, object)
    return block.assign(subroot=parent["subroot"], root=parent["root"], proof=proofs)


def _propagate_paths(
    tiers: Sequence[DataFrame], paths: DataFrame, shape: TreeShape, scratch: Scratch
) -> DataFrame:
    """Propagate ``paths`` down from the nodes above the last tier, and return the first tier's nodes with paths."""

    def extend_paths(block: pd.DataFrame, parent_path: pd.DataFrame) -> pd.DataFrame:
        return _with_paths(block, parent_path, shape)

    for nodes in reversed(tiers):
        schema = StructType([*nodes.schema, *StructType.fromDDL(_PATH_SCHEMA)])
        paths = scratch.store(
            _group_by_superblock(nodes, shape)
            .cogroup(_group_paths_by_superblock(paths))
            .applyInPandas(extend_paths, schema)
        )
    return paths


def _build_leaf_proofs(
    leaves: DataFrame, paths: DataFrame, shape: TreeShape
) -> DataFrame:
    def compute_root(digest: str, proof: list[str]) -> str:
        for step in proof:
            digest = _sha256_hex(step.replace(PROOF_PLACEHOLDER, digest))
        return digest

    def build_manifest_rows(
        block: pd.DataFrame, parent_path: pd.DataFrame
    ) -> pd.DataFrame:
        rows = _with_paths(block, parent_path, shape).rename(columns={"digest": "leaf"})
        rows["folded_root"] = list(map(compute_root, rows["received"], rows["proof"]))
        return rows[
            ["doc_id", "source", "leaf", "subroot", "root", "proof", "folded_root"]
        ]

    # Cast the keys to strings: pandas converts integer columns with nulls to floats, which would round large ids.
    key_types = {name: leaves.schema[name].dataType for name in ("doc_id", "source")}
    blocks = _group_by_superblock(
        leaves.withColumns({name: F.col(name).cast("string") for name in key_types}),
        shape,
    )
    schema = (
        f"doc_id string, source string, leaf string, {_PATH_SCHEMA}, folded_root string"
    )
    manifest = blocks.cogroup(_group_paths_by_superblock(paths)).applyInPandas(
        build_manifest_rows, schema
    )
    restored_keys = {name: F.col(name).cast(dtype) for name, dtype in key_types.items()}
    return manifest.withColumns(
        restored_keys | {"verified": F.col("folded_root") == F.col("root")}
    )
