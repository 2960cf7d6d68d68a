"""Split skewed buckets by recursive prefix filtering, without losing any matching pairs.

Buckets become skewed when many documents collide without being near-duplicates, such as pages from one template.

Shingles are ordered by ascending document frequency, and those that occur in the same set of documents are merged
into one *token*. Two matching documents differ in only a few shingles, so their rarest shared token is among the first
few of each, the second rarest is among the next few, and so on. Assigning a document to one sub-bucket per candidate
next token therefore guarantees that every matching pair still shares a bucket. Splitting continues while it is
cheaper than comparing a bucket's candidate pairs.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiercraft.llm.frames import skew_aware_lookup
from tiercraft.storage import Scratch

# Assigning a document to a bucket costs about as much as rejecting this many candidate pairs.
_PAIRS_PER_ROW = 8
# A split must leave at most this fraction of the pairs, keeping the iteration count logarithmic in the pair count.
_MAX_REMAINING_PAIR_RATIO = 0.75


def compute_bucket_stats(members: DataFrame, *keys: str) -> DataFrame:
    """Compute the size (``n_members``) and estimated candidate pair count (``n_pairs``) of each ``bucket``.

    ``n_pairs`` is the bucket size times the number of members outside its largest ``component``.
    """
    counts = members.groupBy("bucket", *keys, "component").count()
    n_pairs = F.sum("count").cast("double") * (F.sum("count") - F.max("count"))
    return counts.groupBy("bucket", *keys).agg(
        F.sum("count").alias("n_members"), n_pairs.alias("n_pairs")
    )


def split_skewed_buckets(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign documents to sub-buckets so that any matching documents from different components share a bucket.

    Each row of ``docs`` has a document's ``shingles`` and ``needed``, the minimum overlap required for a match.
    The result has ``bucket``, ``doc_id`` and ``component`` columns.
    """
    tokens = scratch.store(_build_ordered_tokens(docs, scratch))
    leaf_dfs = []
    members = tokens.selectExpr(
        "0L AS bucket", "doc_id", "0L AS passed", "0L AS shared"
    )
    while not leaf_dfs or not members.isEmpty():
        frontier = members.join(tokens.hint("merge"), "doc_id").select(
            "bucket", "doc_id", "component", _next_tokens()
        )
        frontier = scratch.store(frontier)
        stats = compute_bucket_stats(frontier).join(
            frontier.groupBy("bucket").agg(F.sum(F.size("next")).alias("n_next")),
            "bucket",
        )
        stats = scratch.store(
            stats.withColumn(
                "is_tried", F.col("n_pairs") > _PAIRS_PER_ROW * F.col("n_next")
            )
        )

        split_candidates = skew_aware_lookup(
            frontier, stats.where("is_tried"), "bucket", "n_members"
        )
        children = split_candidates.select(
            F.col("bucket").alias("parent"), "doc_id", "component", F.inline("next")
        )
        children = scratch.store(
            children.withColumn("bucket", F.xxhash64("parent", "token", "shared"))
        )
        child_stats = scratch.store(
            compute_bucket_stats(children, "parent").where("n_pairs > 0")
        )
        remaining_pairs = child_stats.groupBy(F.col("parent").alias("bucket")).agg(
            F.sum("n_pairs").alias("n_left")
        )
        should_split = F.col("is_tried") & (
            F.zeroifnull("n_left") <= _MAX_REMAINING_PAIR_RATIO * F.col("n_pairs")
        )
        decisions = scratch.store(
            stats.join(remaining_pairs, "bucket", "left").withColumn(
                "is_divided", should_split
            )
        )

        unsplit_members = skew_aware_lookup(
            frontier, decisions.where("NOT is_divided"), "bucket", "n_members"
        )
        leaf_dfs.append(
            scratch.store(unsplit_members.select("bucket", "doc_id", "component"))
        )
        next_buckets = scratch.store(
            child_stats.join(
                decisions.where("is_divided").selectExpr("bucket AS parent"), "parent"
            )
        )
        members = scratch.store(
            skew_aware_lookup(
                children[members.columns], next_buckets, "bucket", "n_members"
            )[members.columns]
        )
        scratch.release(frontier, stats, children, child_stats, decisions, next_buckets)
    return reduce(DataFrame.union, leaf_dfs)


def _build_ordered_tokens(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Build each document's ``tokens``, each with its shingle count (``size``) and shingle offset (``before``).

    Shingles unique to one component are ordered first and do not form tokens.
    """
    shingles = docs.select(
        "doc_id", "component", F.explode("shingles").alias("shingle")
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("n_holders"),
        F.bit_xor(F.xxhash64("doc_id")).alias("token"),
        (F.min("component") < F.max("component")).alias("is_shared"),
    )
    shared = skew_aware_lookup(
        shingles,
        scratch.store(shingle_stats.where("is_shared")),
        "shingle",
        "n_holders",
    )
    tokens = shared.groupBy("doc_id", "n_holders", "token").agg(
        F.count("*").alias("size")
    )
    tokens = tokens.join(
        docs.select(
            "doc_id", "component", "needed", F.size("shingles").alias("n_shingles")
        ),
        "doc_id",
    )
    suffix_size = F.sum("size").over(
        Window.partitionBy("doc_id").orderBy(F.desc("n_holders"), "token")
    )
    tokens_with_offsets = tokens.withColumn("before", F.col("n_shingles") - suffix_size)
    token_list = F.collect_list(F.struct("token", "before", "size")).alias("tokens")
    return tokens_with_offsets.groupBy(
        "doc_id", "component", "needed", "n_shingles"
    ).agg(token_list)


def _next_tokens() -> Column:
    """Return the tokens a document could share next while still being able to reach its minimum overlap.

    A document that has already reached that overlap may share no further tokens with its match, so it also gets
    an entry with a null token.
    """
    offset = F.col("passed")
    overlap = F.col("shared")
    max_skipped = F.col("n_shingles") - F.col("needed")

    def build_state(token: Column, new_offset: Column, new_overlap: Column) -> Column:
        return F.struct(
            token.alias("token"),
            new_offset.alias("passed"),
            new_overlap.alias("shared"),
        )

    candidates = F.filter(
        "tokens", lambda t: t.before.between(offset, overlap + max_skipped)
    )
    states = F.transform(
        candidates, lambda t: build_state(t.token, t.before + t.size, overlap + t.size)
    )
    terminal_state = build_state(
        F.lit(None).cast("long"), F.col("n_shingles").cast("long"), overlap
    )
    return (
        F.when(overlap >= F.col("needed"), F.array_append(states, terminal_state))
        .otherwise(states)
        .alias("next")
    )
