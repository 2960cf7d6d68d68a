import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    split_words,
)
from tiercraft.llm import crowded_buckets, near_dedup
from tiercraft.llm.minhash import ShingleSets
from tiercraft.llm.near_dedup import SimilarityConfig, find_near_duplicates

# A zero-bin LSH band puts all documents in one bucket, so results depend only on the within-bucket search.
ONE_BUCKET = SimilarityConfig(bands=1, band_bins=0)


def shingles(text):
    words = split_words(text, lower=True)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_near_duplicates(texts):
    sets, labels = [shingles(text) for text in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted([labels[a], labels[b]])
            labels = [low if label == high else label for label in labels]
    return {
        i: {"n_shingles": len(sets[i]), "component_id": label, "kept": i == label}
        for i, label in enumerate(labels)
    }


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def slice_words(text, start, stop):
    return " ".join(text.split()[start:stop])


@pytest.mark.parametrize("n_shingles", [4, 40, 2_000])
def test_minhash_signatures_estimate_jaccard_similarity(n_shingles):
    texts = [prose(n_shingles + 4, seed) for seed in range(100)]
    all_texts = pa.array(
        texts + [slice_words(text, n_shingles // 4, None) for text in texts]
    )
    signatures = ShingleSets.of(all_texts, 5).signatures(200)
    assert signatures.all()
    assert np.mean(signatures[:100] == signatures[100:]) == pytest.approx(
        0.75, abs=0.02
    )
    assert (ShingleSets.of(all_texts[7:8], 5).signatures(200) == signatures[7]).all()


def test_connected_components_match_brute_force(spark):
    base_text = prose(400, 1)
    long_text = prose(30_000, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        "",
        "ONE",
        "one two",
        "é",
        "É",
        "la " * 5,
        "la " * 90,
        long_text,
        apply_random_edits(long_text, 300, 0),
    ]
    texts += [slice_words(prose(104, 3), 0, n) for n in (104, 79)] + [
        slice_words(prose(104, 4), 0, n) for n in (104, 78)
    ]
    texts += [slice_words(base_text, start, start + 100) for start in range(0, 300, 12)]
    texts += [apply_random_edits(prose(150, 5), i % 7, i) for i in range(60)] + [
        prose(30, 6)
    ] * 50
    assert collect_by_doc_id(
        find_near_duplicates(documents(spark, texts))
    ) == brute_force_near_duplicates(texts)


def test_finds_pairs_missed_by_initial_bucket_centre(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_CENTRE_GROWTH", 8)
    boilerplate = prose(60, 0)
    texts = [f"{boilerplate} {prose(i % 25, i)}" for i in range(1, 40)]
    texts += [apply_random_edits(prose(80, i % 12), i % 3, i) for i in range(36)]
    assert collect_by_doc_id(
        find_near_duplicates(documents(spark, texts), ONE_BUCKET)
    ) == brute_force_near_duplicates(texts)


def make_templated_texts(n_texts, n_values, seed=0):
    """Generate texts from a single 128-word template with eight randomly filled slots."""
    template = prose(128, 0).split()
    rng = random.Random(seed)
    slot_values = (
        [f"slot{i}value{rng.randrange(n_values)}" for i in range(8)]
        for _ in range(n_texts)
    )
    return [
        " ".join(
            values[i // 16] if i % 16 == 8 else word for i, word in enumerate(template)
        )
        for values in slot_values
    ]


def test_splitting_oversized_bucket_preserves_duplicate_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_CENTRE_GROWTH", 6)
    monkeypatch.setattr(near_dedup, "_LEAST_CROWD_PAIRS", 1)
    monkeypatch.setattr(crowded_buckets, "_PAIRS_PER_ROW", 1)
    texts = make_templated_texts(500, 12)
    texts += [
        apply_random_edits(text, i % 4, i) for i, text in enumerate(texts[:40])
    ] + [slice_words(texts[0], 4, None)]
    expected = brute_force_near_duplicates(texts)
    assert 60 < sum(not row["kept"] for row in expected.values()) < 200
    assert (
        collect_by_doc_id(find_near_duplicates(documents(spark, texts), ONE_BUCKET))
        == expected
    )


def test_candidate_pairs_grow_at_most_linearly_for_templated_texts(spark, monkeypatch):
    pair_counts = []
    original_join = near_dedup.join_skewed

    def join_and_count(*args):
        pairs_df = original_join(*args)
        pair_counts[-1] += pairs_df.count()
        return pairs_df

    monkeypatch.setattr(near_dedup, "join_skewed", join_and_count)
    for n_texts in (1_000, 8_000):
        pair_counts.append(0)
        find_near_duplicates(
            documents(spark, make_templated_texts(n_texts, 50), untidy=False)
        )
    assert pair_counts[1] < 8 * pair_counts[0]


def test_matches_brute_force_without_broadcast_joins(spark, no_broadcasts):
    texts = [apply_random_edits(prose(80, i % 3), i % 2, i) for i in range(12)]
    assert collect_by_doc_id(
        find_near_duplicates(documents(spark, texts, untidy=False), ONE_BUCKET)
    ) == brute_force_near_duplicates(texts)


@pytest.mark.side_by_side
@pytest.mark.parametrize("texts", [[], [None, "", "alone"]])
def test_handles_tables_without_near_duplicates(spark, texts):
    assert collect_by_doc_id(
        find_near_duplicates(documents(spark, texts))
    ) == brute_force_near_duplicates(texts)
