"""Score full documents with a GRU language model trained on the corpus itself.

Each text is tokenized into ASCII-lowercased words followed by an end token. All training words are counted. Every word
that meets a minimum count gets its own token, with no default limit on vocabulary size. Rare and unseen words are
embedded and predicted as one of many suffix classes, then scored by their add-one smoothed probability in that class.

Documents are hash-partitioned into shards by id, so the model does not depend on cluster size. Training makes one pass
over the training tokens, in rounds: every shard in a round starts from the same weights, and the results are averaged.
The vocabulary and weights are stored in tables, and each shard fetches only the entries needed for its own words.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercraft.functions.hashing import hash_keys
from tiercraft.llm.arrays import (
    concat_binary,
    lengths_to_offsets,
    run_start_mask,
    segment_sums,
)
from tiercraft.llm.frames import prepare_corpus, small_arrow_batches
from tiercraft.llm.gru import END_TOKEN, Gru
from tiercraft.llm.vocabulary import Vocabulary, assign_word_ids
from tiercraft.llm.weight_table import BLOCK_SCHEMA, Layout
from tiercraft.session import create_local_dataframe
from tiercraft.storage import Scratch, materialize, prompt_shuffle_cleanup

# Each weight block's task receives data from every shard in a round, so limit the fan-in and add rounds instead.
_MOST_SHARDS = 1024
_MIN_SHARD_BYTES = 8 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    A word seen at least ``min_count`` times gets its own token, subject to the optional ``vocabulary`` size limit.
    Backpropagation is truncated to ``window`` steps. Each round uses ``shards`` shards: more if they would exceed
    ``shard_bytes`` of text, which bounds task memory, and as few as two if they would be small.
    """

    vocabulary: int | None = None
    hidden: int = 24
    window: int = 16
    rounds: int = 4
    shards: int = 6
    shard_bytes: int = 32 << 20
    rate: float = 0.02
    seed: int = 42
    min_count: int = 5

    def schedule(self, n_bytes: int) -> tuple[int, int]:
        """Return the number of rounds and shards per round for ``n_bytes`` of training text."""
        base_shards = max(
            min(self.shards, math.ceil(n_bytes / self.rounds / _MIN_SHARD_BYTES)), 2
        )
        n_rounds = max(
            self.rounds, math.ceil(n_bytes / self.shard_bytes / _MOST_SHARDS)
        )
        return n_rounds, max(
            base_shards, math.ceil(n_bytes / self.shard_bytes / n_rounds)
        )


def score_documents(
    docs: DataFrame, held_out: Column, training: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on the documents where ``held_out`` is false or null, then score all documents.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under an add-one smoothed unigram model) and ``score`` (log10 probability under
    the GRU). Null and empty texts contain only the end token. Long texts are not truncated. Duplicate texts with
    different ids all count in training, while duplicate rows count once. If there are no training documents, no token
    is known and ``base_score`` is 0.
    """
    if training.vocabulary is not None and training.vocabulary < 0:
        raise ValueError("The size of the vocabulary cannot be negative")
    spark = docs.sparkSession
    texts = prepare_corpus(docs, F.coalesce(held_out, F.lit(False)).alias("held_out"))
    n_bytes = dict(
        texts.groupBy("held_out").agg(F.sum(F.octet_length("text") + 1)).collect()
    )
    n_rounds, width = training.schedule(n_bytes.get(False, 0))
    n_training = n_rounds * width
    n_held_out = width * math.ceil(n_bytes.get(True, 0) / training.shard_bytes / width)
    doc_hash = F.xxhash64("doc_id", F.lit(training.seed))
    n_shards = n_training + n_held_out
    shard_id = F.when(
        F.col("held_out"), n_training + F.pmod(doc_hash, F.lit(max(n_held_out, 1)))
    )
    sharded = texts.select(
        "doc_id",
        "text",
        shard_id.otherwise(F.pmod(doc_hash, F.lit(n_training))).alias("shard"),
    )

    with Scratch("zstd") as scratch, prompt_shuffle_cleanup(spark), small_arrow_batches(
        spark
    ):
        encoded = scratch.store(
            assign_word_ids(
                sharded.repartitionById(n_shards, F.col("shard").cast("int")), n_shards
            )
        )
        vocabulary = Vocabulary.gather(
            encoded, n_training, training.min_count, training.vocabulary, scratch
        )
        shards = _ShardedCorpus(
            encoded,
            vocabulary,
            Layout.of(vocabulary.grid, training.hidden, training.seed),
            scratch,
        )
        blocks = _train(spark, shards, n_rounds, width, training, scratch)
        schema = "shard long, doc_id long, n_tokens long, n_known long, count_logs double, score double"
        score_dfs = (
            shards.map(_score_shard, schema, blocks, first, width)
            for first in range(0, n_shards, width)
        )
        log_count_sum = F.col("count_logs") + math.log10(vocabulary.n_documents + 1)
        result = reduce(DataFrame.union, map(scratch.store, score_dfs)).select(
            "doc_id",
            (F.col("shard") >= n_training).alias("held_out"),
            "n_tokens",
            (F.col("n_known") + int(vocabulary.n_documents > 0)).alias("n_known"),
            F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
            (
                log_count_sum
                - F.col("n_tokens") * math.log10(vocabulary.smoothed_total)
            ).alias("base_score"),
            "score",
        )
        return materialize(result)


@dataclass(frozen=True)
class _Shard:
    """One task's documents, in seeded random order, and the network built from the weight slices in ``parcels``.

    The word ids of document ``d`` start at ``offsets[d]``. Each word id maps to a token and a row of ``counts``.
    """

    no: int
    doc_ids: np.ndarray
    words: np.ndarray
    offsets: np.ndarray
    token_of: np.ndarray
    counts: np.ndarray
    network: Gru
    parcels: pa.Table

    @classmethod
    def assemble(
        cls, batches: Iterator[pa.RecordBatch], layout: Layout
    ) -> "_Shard | None":
        batches_by_key = {key: [] for key in ("doc_id", "bucket", "block")}
        for batch in batches:
            for key, key_batches in batches_by_key.items():
                key_batches.append(batch.filter(batch[key].is_valid()))
        if not batches_by_key["doc_id"]:
            return None
        docs, lookups, weights = (
            pa.Table.from_batches(batches_by_key.pop(key))
            for key in list(batches_by_key)
        )
        order = np.argsort(hash_keys(layout.seed, docs["doc_id"].to_numpy()))
        lookups = lookups.sort_by("bucket")
        word_ids = [
            np.frombuffer(docs["rows"][i].as_buffer(), np.int32) for i in order.tolist()
        ]
        tokens, token_idx = np.unique(
            np.append(concat_binary(lookups["rows"], np.int64), END_TOKEN),
            return_inverse=True,
        )
        word_fields = (
            np.concatenate(word_ids),
            lengths_to_offsets(list(map(len, word_ids))),
            token_idx.astype(np.int32),
        )
        counts = concat_binary(lookups["values"], np.int64).reshape(-1, 2)
        network = layout.network(tokens, weights)
        return cls(
            docs["shard"][0].as_py(),
            docs["doc_id"].to_numpy()[order],
            *word_fields,
            counts,
            network,
            weights,
        )

    def tokens(self) -> np.ndarray:
        """Return the concatenated tokens of all documents, including end tokens."""
        return np.insert(self.token_of.take(self.words), self.offsets[1:], END_TOKEN)


class _ShardedCorpus:
    """Co-locates each shard's documents, vocabulary lookups and weights in a single task."""

    def __init__(
        self,
        encoded: DataFrame,
        vocabulary: Vocabulary,
        layout: Layout,
        scratch: Scratch,
    ):
        def build_requests(lookups: pa.Table) -> pa.Table:
            tokens = np.sort(
                np.append(concat_binary(lookups["tokens"], np.int64), END_TOKEN)
            )
            request_columns = layout.requests(tokens[run_start_mask(tokens)])
            return pa.table(
                {
                    "shard": pa.repeat(
                        lookups["shard"][0], len(request_columns["block"])
                    ),
                    **request_columns,
                }
            )

        docs = encoded.where("doc_id IS NOT NULL").selectExpr(
            "shard", "doc_id", "words AS rows"
        )
        lookups = vocabulary.answers.selectExpr(
            "shard", "bucket", "tokens AS rows", "counts AS values"
        )
        # A shard whose texts have no words still needs the end token.
        shard_tokens = vocabulary.answers.select("shard", "tokens").union(
            docs.select("shard", F.lit(b"")).distinct()
        )
        requests = shard_tokens.groupBy("shard").applyInArrow(
            build_requests, "shard long, block long, rows binary"
        )
        self._requests = scratch.store(requests)
        self._contents = docs.unionByName(lookups, allowMissingColumns=True)
        self.layout = layout

    def map(
        self,
        work: Callable[[_Shard], Iterator],
        schema: str,
        blocks: DataFrame,
        first: int,
        n: int,
    ) -> DataFrame:
        """Apply ``work`` to each of the ``n`` shards starting at ``first``, using the given weight blocks."""
        layout = self.layout
        in_range = F.col("shard").between(first, first + n - 1)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if shard := _Shard.assemble(batches, layout):
                pa.default_memory_pool().release_unused()
                yield from work(shard)

        weights = layout.serve(self._requests.where(in_range), blocks)
        combined = self._contents.where(in_range).unionByName(
            weights, allowMissingColumns=True
        )
        return combined.repartitionById(
            n, (F.col("shard") - first).cast("int")
        ).mapInArrow(process_partition, schema)


def _train(
    spark: SparkSession,
    shards: _ShardedCorpus,
    n_rounds: int,
    width: int,
    training: TrainingConfig,
    scratch: Scratch,
) -> DataFrame:
    """Run all training rounds and return the stored weight blocks. The learning rate decays linearly to a tenth."""
    blocks = create_local_dataframe(spark, [], BLOCK_SCHEMA)
    rates = np.linspace(training.rate, training.rate / 10, n_rounds + 1)
    for round_idx in range(n_rounds):
        train_fn = partial(
            _train_shard,
            shards.layout,
            training.window,
            rates[round_idx : round_idx + 2],
        )
        schema = "shard long, n_tokens long, block long, rows binary, values binary"
        prev_blocks = blocks
        updates = shards.map(train_fn, schema, blocks, round_idx * width, width)
        blocks = scratch.store(shards.layout.averaged(updates, blocks))
        scratch.release(prev_blocks)
    return blocks


def _train_shard(
    layout: Layout, window: int, rates: np.ndarray, shard: _Shard
) -> Iterator[pa.RecordBatch]:
    tokens = shard.tokens()
    shard.network.train(tokens, window, *rates)
    for update in layout.changes(shard.network, shard.parcels):
        columns = [[value] for value in (shard.no, len(tokens), *update)]
        yield pa.record_batch(columns, ["shard", "n_tokens", "block", "rows", "values"])


def _score_shard(shard: _Shard) -> Iterator[pa.RecordBatch]:
    def sum_per_document(values: np.ndarray, dtype: type = float) -> np.ndarray:
        return segment_sums(values.take(shard.words), shard.offsets, dtype)

    (counts, totals), offsets = shard.counts.T, shard.offsets + np.arange(
        len(shard.offsets)
    )
    network_score = shard.network.log_likelihoods(shard.tokens(), offsets) / math.log(
        10
    )
    yield pa.record_batch(
        {
            "shard": np.full(len(shard.doc_ids), shard.no),
            "doc_id": shard.doc_ids,
            "n_tokens": np.diff(offsets),
            "n_known": sum_per_document(counts > 0, np.int64),
            "count_logs": sum_per_document(np.log10(counts + 1)),
            "score": network_score + sum_per_document(np.log10((counts + 1) / totals)),
        }
    )
