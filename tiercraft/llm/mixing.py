"""Mix sources to target weights by Sainte-Laguë apportionment of fixed-size word blocks, entirely in Spark SQL.

The mix consists of blocks with equal word counts. Blocks are allocated to sources by target, then to each source's
shards by size, which gives every shard an integer quota. A shard's documents form a circular sequence in seeded random
order. Its quota of consecutive blocks is sampled from a seeded starting block, wrapping around as needed to upsample
the source. Large sources are split into many shards, so no task holds an entire one. Only the totals, one row per
source, are ranked in a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiercraft.llm.frames import (
    WORD_PATTERN,
    broadcast_if_small,
    prepare_corpus,
    deduplicate_by_key,
)
from tiercraft.storage import materialize

_LEAST_SHARD_WORDS = 50_000
_MOST_SHARDS = 500_000
_MIN_BLOCKS_PER_SOURCE = 2_000


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    share: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 1024,
    seed: int = 42,
) -> DataFrame:
    """Compute how much of each document to sample for a mix of ``share`` times the corpus word count.

    ``weights`` maps sources to weights; omitted sources get 0. A sequence is assigned to the sources cyclically, in
    code-point order with the null source last. Each source's target is capped at ``max_repeats`` times its size, and
    the excess is redistributed by weight. The block size is reduced below ``block_words`` if the smallest positive
    target would otherwise get fewer than 2,000 blocks, so small sources are not lost to rounding.

    Returns ``doc_id``, ``size`` in words, ``source_size``, ``target``, ``taken`` (the document's words in the selected
    blocks, including repeats), ``copies`` and ``source``. ``copies`` is for whole-document sampling, and keeps each
    source within half a document of its sampled word count.
    Null is treated as a separate source, documents with no words are never sampled, and tied quotients go to the
    earlier source or shard. The result depends on the seed, not on row order or partitioning.
    """
    size = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("size")
    # Wrap the source name in an array to get a null-safe join key.
    join_key = F.array(F.col("source").cast("string")).alias("key")
    doc_sizes = materialize(
        prepare_corpus(docs, "source").select("doc_id", join_key, size)
    )
    sources = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = _with_targets(_with_weights(sources, weights), share, max_repeats)
    sources = broadcast_if_small(materialize(_with_blocks(sources, block_words)))

    id_hash = F.xxhash64("doc_id", F.lit(seed))
    sharded = doc_sizes.join(sources, "key").withColumns(
        {"draw": id_hash, "shard": F.pmod(id_hash, F.col("n_shards"))}
    )
    shard_key = ["source_no", "shard"]
    shards = sharded.groupBy(*shard_key, "source_blocks").agg(
        F.sum("size").alias("ring")
    )
    quotas = apportion(shards, ["source_no"], "shard", "ring", "source_blocks").select(
        *shard_key, "ring", "seats"
    )

    start_offset = F.sum("size").over(
        Window.partitionBy(*shard_key).orderBy("draw", "doc_id")
    ) - F.col("size")
    with_offsets = sharded.withColumn("before", start_offset).join(
        broadcast_if_small(materialize(quotas)), shard_key
    )
    doc_bounds = F.col("before"), F.expr("before + size")
    sampled_to_start, sampled_to_end = (
        _words_sampled_before(offset, max_repeats, seed) for offset in doc_bounds
    )
    sampled_words = (
        F.when(F.col("size") > 0, sampled_to_end - sampled_to_start)
        .otherwise(0)
        .cast("long")
    )
    columns = ["doc_id", "size", "source_size", "target"]
    plan = materialize(
        with_offsets.select(
            *columns, sampled_words.alias("taken"), F.col("key")[0].alias("source")
        )
    )
    return _with_copy_counts(plan).select(
        *columns, "taken", F.col("copies").cast("int"), "source"
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document according to the plan's ``copies``, preserving all columns."""
    copies = broadcast_if_small(
        materialize(plan.where("copies > 0").select("doc_id", "copies"))
    )
    rows = (
        deduplicate_by_key(docs)
        .select("doc_id", F.struct("*").alias("row"))
        .join(copies, "doc_id")
    )
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def apportion(
    df: DataFrame, group_cols: list[str], id_col: str, votes: str, total_seats_col: str
) -> DataFrame:
    """Add a ``seats`` column that allocates each group's ``total_seats_col`` by the Sainte-Laguë method.

    Seats go to the highest quotients ``votes / (2 * seats so far + 1)``. In a group of P rows, a row's allocation lies
    between its rounded shares of ``total - P/2`` and ``total + P/2``. Only the seats between these bounds are
    enumerated and ranked, so the cost does not depend on the total number of seats.
    """
    window = Window.partitionBy(*group_cols)
    vote_share = F.coalesce(
        F.try_divide(F.col(votes), F.sum(votes).over(window)), F.lit(0.0)
    )
    margin = F.count("*").over(window) / 2
    bounded = df.select(
        "*",
        F.greatest(
            F.floor(vote_share * (F.col(total_seats_col) - margin)), F.lit(0)
        ).alias("sure"),
        F.ceil(vote_share * (F.col(total_seats_col) + margin)).alias("possible"),
    ).withColumn("open", F.col(total_seats_col) - F.sum("sure").over(window))
    candidate_seats = bounded.withColumn(
        "held", F.explode(F.sequence("sure", "possible"))
    )
    rank = F.row_number().over(
        window.orderBy(F.desc(F.col(votes) / (2 * F.col("held") + 1)), id_col)
    )
    allocated = candidate_seats.withColumn(
        "won", (rank <= F.col("open")) & (F.col(votes) > 0)
    )
    return allocated.groupBy(*df.columns).agg(
        (F.max("sure") + F.count_if("won")).alias("seats")
    )


def _with_copy_counts(plan: DataFrame) -> DataFrame:
    """Add ``copies``, rounding partially sampled documents to best match each source's sampled word count.

    The largest fractions are rounded up first. Each shard has at most two partial documents, so the shard count
    bounds the number of rows ranked in a source's task.
    """
    plan = plan.selectExpr(
        "*", "taken DIV greatest(size, 1) AS copies", "taken % greatest(size, 1) AS cut"
    )
    source_window = Window.partitionBy("source")
    cumulative_size = F.sum("size").over(
        source_window.orderBy(F.desc(F.col("cut") / F.col("size")), "doc_id")
    )
    should_round_up = cumulative_size - F.col("size") / 2 <= F.sum("cut").over(
        source_window
    )
    rounded = plan.where("cut > 0").withColumn(
        "copies", F.col("copies") + should_round_up.cast("int")
    )
    return plan.where("cut = 0").union(rounded)


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and no negative one")
    source_name = F.col("key")[0]
    weight_array = F.lit([float(value) for value in values])
    numbered = sources.withColumn(
        "source_no",
        F.row_number().over(Window.orderBy(source_name.asc_nulls_last())) - 1,
    )
    if isinstance(weights, Mapping):
        keys = F.array(*(F.array(F.lit(source).cast("string")) for source in weights))
        position = F.array_position(keys, F.col("key")).cast("int") - 1
    else:
        position = F.col("source_no") % len(values)
    return numbered.withColumn(
        "weight", F.coalesce(F.get(weight_array, position), F.lit(0.0))
    )


def _with_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add ``target`` word counts by weighted water-filling, capping each source at ``max_repeats`` times its size."""
    window = Window.partitionBy()
    cap = F.col("source_size") * float(max_repeats)
    asc_window = window.orderBy(
        F.try_divide(cap, "weight").asc_nulls_last(), "source_no"
    )
    desc_window = window.orderBy(
        F.try_divide(cap, "weight").desc_nulls_first(), F.desc("source_no")
    )
    remaining_budget = F.sum("source_size").over(window) * float(share) - (
        F.sum(cap).over(asc_window) - cap
    )
    levels = sources.withColumn(
        "level", F.try_divide(remaining_budget, F.sum("weight").over(desc_window))
    )
    words_per_weight = F.coalesce(F.max("level").over(window), F.lit(0.0))
    return levels.withColumn(
        "target", F.least(cap, words_per_weight * F.col("weight"))
    ).drop("level", "weight")


def _with_blocks(sources: DataFrame, block_words: int) -> DataFrame:
    window = Window.partitionBy()
    min_target = F.min(F.when(F.col("target") > 0, F.col("target"))).over(window)
    max_block_size = F.floor(min_target / _MIN_BLOCKS_PER_SOURCE)
    block_size = F.greatest(F.least(F.lit(block_words), max_block_size), F.lit(1))
    shard_words = F.greatest(
        F.lit(_LEAST_SHARD_WORDS), F.sum("source_size").over(window) / _MOST_SHARDS
    )
    sized = sources.select(
        "*",
        block_size.alias("block"),
        F.round(F.sum("target").over(window) / block_size)
        .cast("long")
        .alias("all_blocks"),
        F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1)).alias(
            "n_shards"
        ),
    )
    return apportion(sized, [], "source_no", "target", "all_blocks").withColumnRenamed(
        "seats", "source_blocks"
    )


def _words_sampled_before(position: Column, max_repeats: int, seed: int) -> Column:
    """Count the sampled words before ``position`` in a shard, including repeats from wraparound."""
    shard_size = F.greatest("ring", F.lit(1))
    block_size = F.col("block")
    start = (
        F.pmod(F.xxhash64("key", "shard", F.lit(seed)), F.ceil(shard_size / block_size))
        * block_size
    )
    end = start + F.least(F.col("seats") * block_size, shard_size * max_repeats)

    def count_up_to(offset: Column) -> Column:
        return F.floor(offset / shard_size) * position + F.least(
            offset % shard_size, position
        )

    return count_up_to(end) - count_up_to(start)
