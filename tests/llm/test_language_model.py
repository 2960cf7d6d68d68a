import math
import random
from bisect import bisect_right
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    read_texts,
    word,
    split_words,
)
from tiercraft.llm import gru, jobs, language_model, token_grid, weight_table
from tiercraft.llm.gru import (
    END_TOKEN,
    PER_TOKEN_WEIGHTS,
    Gru,
    init_shared_weights,
    init_token_weights,
)
from tiercraft.llm.language_model import TrainingConfig, score_documents
from tiercraft.llm.token_grid import TokenGrid
from tiercraft.llm.vocabulary import Vocabulary
from tiercraft.llm.words import Words


def make_untrained_gru(counts):
    grid = TokenGrid.of(np.ones(len(counts), int), counts)
    tokens = np.arange(len(counts))
    trees, forks = grid.trees_of(tokens)
    token_weights = {
        name: init_token_weights(name, grid, ids, 3, 0)
        for name, ids in zip(PER_TOKEN_WEIGHTS, (tokens, forks))
    }
    return Gru(init_shared_weights(grid, 3, 0) | token_weights, trees)


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    untrained = make_untrained_gru(np.ones(9))
    return replace(
        untrained,
        weights={
            name: rng.normal(0, 0.7, values.shape)
            for name, values in untrained.weights.items()
        },
    )


def reference_log_probability(weights, tokens, starts=range(10)):
    """Return the log probability of `tokens` under the full model. `starts` holds the first token of each grid cell."""
    state = np.zeros(weights["recurrent"].shape[1])
    previous = END_TOKEN
    total = 0.0
    for token in tokens:
        input_proj = np.split(
            weights["input"] @ np.append(weights["embedding"][previous], 1), 3
        )
        hidden_proj = np.split(weights["recurrent"] @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        previous = token
        cell = bisect_right(starts, token) - 1
        row, member = divmod(cell, len(weights["classes"]))
        for layer, target in (
            (weights["classes"], row),
            (weights["members"][row], member),
        ):
            exp_logits = np.exp(layer @ np.append(state, 1))
            total += math.log(exp_logits[target] / exp_logits.sum())
        node = token + starts[cell + 1] - 2 * starts[cell]
        while node > 1:
            node, side = divmod(node, 2)
            total -= math.log1p(
                math.exp(
                    (1 - 2 * side)
                    * weights["forks"][starts[cell] + node]
                    @ np.append(state, 1)
                )
            )
    return total


def assert_unigram_columns(scored, texts):
    tokens = {
        doc_id: [*split_words(text, lower=True), None] for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for doc_id in texts
        if not scored[doc_id]["held_out"]
        for token in tokens[doc_id]
    )
    n_train = counts.total()
    assert scored.keys() == texts.keys()
    for doc_id, row in scored.items():
        base_score = sum(
            math.log10((counts[token] + 1) / (n_train + len(counts) + 1))
            for token in tokens[doc_id]
        )
        expected = (
            len(tokens[doc_id]),
            sum(token in counts for token in tokens[doc_id]),
            n_train,
            pytest.approx(base_score, rel=1e-9),
        )
        assert (
            row["n_tokens"],
            row["n_known"],
            row["train_tokens"],
            row["base_score"],
        ) == expected
        assert -math.inf < row["score"] < 0


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(1)
    window = (
        rng.integers(9, size=(6, 4)),
        rng.integers(9, size=(6, 4)),
        rng.normal(size=(3, 4)),
    )
    loss, gradients, _ = network.gradients(*window)
    for name, values in network.weights.items():
        delta = rng.normal(size=values.shape) * 1e-7
        perturbed_loss = replace(
            network, weights=network.weights | {name: values + delta}
        ).gradients(*window)[0]
        assert perturbed_loss - loss == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-4
        ), name


def test_state_is_carried_across_windows_but_not_across_documents(network, monkeypatch):
    monkeypatch.setattr(gru, "_SCORED_AT_ONCE", 7)
    rng = np.random.default_rng(2)
    sequences = [[*rng.integers(1, 9, size=n), END_TOKEN] for n in (5, 0, 90, 5, 31)]
    actual = network.log_likelihoods(
        np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])
    )
    assert actual == pytest.approx(
        [reference_log_probability(network.weights, tokens) for tokens in sequences]
    )


def test_learns_word_order_regardless_of_partitioning(spark):
    def make_cyclic_words(offset, n=120):
        return [word((offset + step) % 30) for step in range(n)] + [
            f"Rare{offset % 200}"
        ]

    shuffled = random.Random(0).sample(make_cyclic_words(0), 121)
    texts = [
        " ".join(words)
        for words in (
            make_cyclic_words(0),
            shuffled,
            make_cyclic_words(1, 20_000),
            *map(make_cyclic_words, range(300)),
        )
    ]
    texts = dict(enumerate(["never seen words", *texts, *EDGE_CASE_TEXTS]))
    docs = documents(spark, texts)
    held_out = F.col("doc_id") < 4
    config = TrainingConfig(vocabulary=40)
    scored = collect_by_doc_id(score_documents(docs, held_out, config))
    assert_unigram_columns(scored, texts)
    assert (
        scored[1]["score"] > scored[1]["base_score"] / 4
        and scored[2]["score"] < scored[2]["base_score"]
    )
    assert scored[3]["score"] > scored[3]["base_score"] / 4
    rescored = collect_by_doc_id(score_documents(docs.repartition(5), held_out, config))
    assert rescored == {
        doc_id: pytest.approx(row, rel=1e-4) for doc_id, row in scored.items()
    }


def test_tokens_sharing_a_cell_have_valid_probabilities_and_gradients(monkeypatch):
    monkeypatch.setattr(token_grid, "_GRID_CELLS", 4)
    counts = np.array([90.0, *range(30, 0, -1)])
    tokens = np.arange(31)
    rng = np.random.default_rng(3)
    untrained = make_untrained_gru(counts)
    network = replace(
        untrained,
        weights={
            name: rng.normal(0, 0.7, w.shape) for name, w in untrained.weights.items()
        },
    )

    def compute_probabilities(model):
        return np.exp(
            [
                model.log_likelihoods(np.array([token]), np.array([0, 1]))[0]
                for token in tokens
            ]
        )

    assert compute_probabilities(untrained) == pytest.approx(
        counts / counts.sum(), rel=1e-5
    )
    assert compute_probabilities(network).sum() == pytest.approx(1)
    window = (
        rng.choice(tokens, (6, 9)),
        rng.choice(tokens, (6, 9)),
        rng.normal(size=(3, 9)),
    )
    loss, gradients, _ = network.gradients(*window)
    for name, values in network.weights.items():
        delta = rng.normal(size=values.shape) * 1e-7
        perturbed_loss = replace(
            network, weights=network.weights | {name: values + delta}
        ).gradients(*window)[0]
        assert perturbed_loss - loss == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-4
        ), name


def test_weight_table_scores_match_full_model_reference(spark, monkeypatch):
    monkeypatch.setattr(token_grid, "_GRID_CELLS", 9)
    monkeypatch.setattr(weight_table, "_BLOCK_ROWS", 16)
    monkeypatch.setattr(language_model, "_MOST_SHARDS", 3)
    original_gather = Vocabulary.gather
    original_train = language_model._train
    token_by_hash = {}
    trained = {}

    def capture_tokens(numbered_df, *args):
        vocabulary = original_gather(numbered_df, *args)
        for row in numbered_df.join(vocabulary.answers, ["shard", "bucket"]).collect():
            token_by_hash.update(
                zip(
                    np.frombuffer(row.words, np.uint64)[::2],
                    np.frombuffer(row.tokens, np.int64),
                )
            )
        return vocabulary

    def capture_weights(session, shards, *args):
        blocks = original_train(session, shards, *args)
        trained.update(blocks.collect(), layout=shards.layout, schedule=args[:2])
        return blocks

    monkeypatch.setattr(Vocabulary, "gather", capture_tokens)
    monkeypatch.setattr(language_model, "_train", capture_weights)
    rng = random.Random(0)
    texts = {
        i: " ".join(word(int(rng.paretovariate(0.3)) % 900) for _ in range(i % 90))
        for i in range(150)
    }
    config = TrainingConfig(hidden=4, rounds=1, shard_bytes=4_000)
    scored = collect_by_doc_id(
        score_documents(documents(spark, texts), F.col("doc_id") % 5 == 0, config)
    )
    assert_unigram_columns(scored, texts)

    layout = trained["layout"]
    initial_blocks = (
        layout.first_values(i).astype(np.float16)
        for i in range(1 + 2 * math.ceil(layout.grid.n_tokens / 16))
    )
    blocks = (
        np.frombuffer(trained.get(i, block), np.float16)
        for i, block in enumerate(initial_blocks)
    )
    shared, *token_blocks = (block.astype(float).reshape(-1, 5) for block in blocks)
    weights = {
        "input": shared[:12],
        "recurrent": shared[12:24, :4],
        "classes": shared[24:27],
    }
    weights |= {
        "members": shared[27:].reshape(3, 3, 5),
        "embedding": np.vstack(token_blocks[::2])[:, :4],
    }
    weights |= {"forks": np.vstack(token_blocks[1::2])}
    hashes_by_doc = {
        doc_id: Words.split(pa.array([text])).hashes() for doc_id, text in texts.items()
    }
    counts = Counter(
        h for doc_id in hashes_by_doc if doc_id % 5 for h in hashes_by_doc[doc_id]
    )
    token_totals = Counter()
    for h, n in counts.items():
        token_totals[token_by_hash[h]] += n + 1
    for doc_id, hashes in hashes_by_doc.items():
        rare_hashes = [h for h in hashes if counts[h] < 5]
        within_class_log_prob = sum(
            math.log((counts[h] + 1) / (token_totals[token_by_hash[h]] + 1))
            for h in rare_hashes
        )
        model_log_prob = reference_log_probability(
            weights, [*map(token_by_hash.get, hashes), END_TOKEN], layout.grid.starts
        )
        assert scored[doc_id]["score"] == pytest.approx(
            (model_log_prob + within_class_log_prob) / math.log(10), rel=1e-5
        )
    assert trained["schedule"] == (2, 3) and np.diff(layout.grid.starts).max() > 32


def test_rare_word_order_affects_score_with_large_vocabulary(spark):
    common = [
        " ".join(word(i) for i in range(start, 70_000, 100)) for start in range(100)
    ]
    at_min_count = "alpha bravo charlie delta echo"
    below_min_count = "foxtrot golf hotel india juliett"
    probes = [
        " ".join(text.split()[::step])
        for text in (at_min_count, below_min_count)
        for step in (1, -1)
    ]
    texts = dict(
        enumerate([*probes, *common * 6, *[at_min_count] * 5, below_min_count])
    )
    scored = collect_by_doc_id(
        score_documents(documents(spark, texts), F.col("doc_id") < 4)
    )
    assert_unigram_columns(scored, texts)
    assert (
        abs(scored[0]["score"] - scored[1]["score"]) > 1e-4
        and abs(scored[2]["score"] - scored[3]["score"]) > 1e-4
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "texts, held_out", [({}, False), ({1: "a b", 2: None}, True), ({1: None}, False)]
)
def test_handles_empty_or_minimal_training_set(spark, texts, held_out):
    assert_unigram_columns(
        collect_by_doc_id(score_documents(documents(spark, texts), F.lit(held_out))),
        texts,
    )


def test_job_beats_unigram_baseline_on_held_out_documents(spark, medium_dir):
    scored = collect_by_doc_id(jobs.language_model_scores(spark, medium_dir))
    assert_unigram_columns(scored, read_texts(medium_dir))
    held_out = [row for row in scored.values() if row["held_out"]]
    assert np.mean([row["score"] > row["base_score"] for row in held_out]) > 0.9
