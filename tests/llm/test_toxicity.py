"""Tests for toxicity features and scoring. All insults are made-up words."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    read_texts,
)
from tiercraft.llm import jobs
from tiercraft.llm.arrays import HashTable
from tiercraft.llm.boosted_trees import BoostedTrees, IsotonicCurve
from tiercraft.llm.toxicity import ToxicityModel
from tiercraft.llm.toxicity_features import FEATURES, Reading, extract_text_features

INSULTS = ["zorpster", "wuzzrot", "prixtoad"]


def rude(n_words, seed, insults=INSULTS):
    words = prose(n_words, seed).split()
    rng = random.Random(seed)
    for _ in range(2 + n_words // 50):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (prose if i % 5 else rude)(20 + i % 13 * 20, i) for i in range(400)
    ] + EDGE_CASE_TEXTS
    label_rows = [(i, int(i % 5 == 0 and i < 400)) for i in range(len(texts))] + [
        (1, None),
        (2, 7),
        (None, 1),
        (0, 1),
    ]
    return ToxicityModel.fit(
        documents(spark, texts), labels(spark, label_rows), sample_rows=350
    )


def test_features_match_hand_computed_values():
    lexicon = HashTable.of(
        Reading.of(pa.array(["zorp étron"])).terms()[0], np.array([2, 0])
    )
    rows = extract_text_features(
        pa.array(["You big Z0RP!! “Étron”", None, "zorp", "you"]), lexicon
    )
    first, empty, third, _ = (dict(zip(FEATURES, row, strict=True)) for row in rows)
    assert (
        first["weak_word_count"],
        first["strong_word_count"],
        first["strong_word_density"],
    ) == (2, 1, 1 / 4)
    assert (first["second_person_density"], first["second_person_proximity"]) == (
        1 / 4,
        1 / 2,
    )
    assert (
        first["capital_rate"],
        first["exclamation_rate"],
        first["obfuscation_rate"],
    ) == (5 / 28, 2 / 28, 1 / 4)
    assert not any(empty.values())
    assert (third["fair_term_count"], third["second_person_proximity"]) == (1, 0)


def reference_features(text, grade_by_term):
    """Compute lexicon and second-person features for lowercase text with a brute-force window search."""
    words = text.split()
    grades = [
        (grade_by_term.get(word, -1), grade_by_term.get(word[:4] + "-", -1))
        for word in words
    ]
    weights = [sum(3**grade for grade in pair if grade >= 0) for pair in grades]
    starts = [i for i, weight in enumerate(weights) if weight]
    best_start = max(starts, key=lambda i: sum(weights[i : i + 150]), default=0)
    window = dict(list(enumerate(grades))[best_start : best_start + 150])
    counts = [
        sum(pair[kind] >= min_grade for pair in window.values())
        for kind in (0, 1)
        for min_grade in range(3)
    ]
    hits = [i for i in window if max(window[i]) >= 1]
    pronouns = [i for i, w in enumerate(words) if w == "you"]
    proximity = max(
        (1 / abs(hit - pronoun) for hit in hits for pronoun in pronouns), default=0
    )
    lexicon_features = [
        value
        for count in counts
        for value in (count, count / min(len(words) or 1, 150))
    ]
    return [*lexicon_features, len(hits), len(pronouns) / (len(words) or 1), proximity]


def test_features_match_brute_force_reference():
    rng, (words, stems) = (
        random.Random(0),
        Reading.of(pa.array([" ".join(INSULTS)])).terms(),
    )
    lexicon = HashTable.of(np.append(words, stems[:2]), np.array([0, 1, 2, 2, 0]))
    grade_by_term = dict(zip([*INSULTS, "zorp-", "wuzz-"], [0, 1, 2, 2, 0]))
    vocabulary = [*INSULTS, "zorpish", "you", *prose(150, 0).split()]
    texts = [
        " ".join(rng.choices(vocabulary, k=n))
        for n in (0, 3, 40, 149, 150, 151, 400, 3_000) * 5
    ]
    actual = extract_text_features(pa.array(texts), lexicon)[:, :15]
    np.testing.assert_allclose(
        actual, [reference_features(text, grade_by_term) for text in texts]
    )


def test_each_stump_takes_best_newton_step_across_thresholds():
    rng = random.Random(1)
    x = [rng.randrange(30) for _ in range(200)]
    y, margins = [int(rng.random() < abs(value - 12) / 20) for value in x], [0.0] * 200
    for _ in range(4):
        probs, candidates = [1 / (1 + math.exp(-margin)) for margin in margins], []
        hessians = [prob * (1 - prob) for prob in probs]
        for threshold in range(29):
            leaves = [
                [i for i in range(200) if (x[i] > threshold) == is_right]
                for is_right in (False, True)
            ]
            sums = [
                (sum(y[i] - probs[i] for i in leaf), 1 + sum(hessians[i] for i in leaf))
                for leaf in leaves
            ]
            candidates.append(
                (
                    sum(g * g / h for g, h in sums),
                    threshold,
                    [0.2 * g / h for g, h in sums],
                )
            )
        _, threshold, leaf_values = max(candidates)
        margins = [
            margin + leaf_values[value > threshold] for margin, value in zip(margins, x)
        ]
    matrix = np.array(x, float)[:, None]
    assert BoostedTrees.fit(matrix, np.array(y), n_trees=4, depth=1).margins(
        matrix
    ) == pytest.approx(margins)


def test_long_texts_rarely_cause_false_positives_or_negatives(spark, medium_dir):
    docs_df = jobs.read_table(spark, medium_dir, "documents")
    texts = read_texts(medium_dir)
    rng = random.Random(0)
    fitted_model = jobs.fit_toxicity(docs_df, medium_dir)
    scores = dict(sorted(fitted_model.score(docs_df).collect()))
    clean, toxic = [texts[i] for i in scores if scores[i] < 0.1], [
        texts[i] for i in scores if scores[i] == 1
    ]
    toxic, long_docs = [text for text in toxic if len(text.split()) > 150], [
        rng.sample(clean, 300) for _ in range(20)
    ]
    long_docs += [
        [*parts[:200], rng.choice(toxic), *parts[200:]] for parts in long_docs
    ]
    long_scores = dict(
        fitted_model.score(
            documents(spark, list(map("\n".join, long_docs)), untidy=False)
        ).collect()
    )
    flagged = [long_scores[i] >= 0.7 for i in range(40)]
    # Each text has a thousand passages, so even a low per-passage error rate misclassifies some texts.
    assert sum(flagged[:20]) <= 2 and sum(flagged[20:]) >= 15


def test_trees_learn_feature_interaction():
    x = np.random.default_rng(0).random((4_000, 4))
    y = ((x[:, 0] > 0.3) ^ (x[:, 1] > 0.6)).astype(int)
    assert (
        np.mean(
            (BoostedTrees.fit(x[:3_000], y[:3_000]).margins(x[3_000:]) > 0) == y[3_000:]
        )
        > 0.97
    )


def test_isotonic_curve_pools_adjacent_violators_and_ties():
    curve = IsotonicCurve.fit(
        np.array([1.0, 2, 3, 3, 4, 6]), np.array([0, 1, 1, 0, 0, 1])
    )
    assert curve(np.array([-9.0, 1, 2, 3, 4, 5, 6, 9])).tolist() == [
        0,
        0,
        0.5,
        0.5,
        0.5,
        0.75,
        1,
        1,
    ]


def test_classifies_unseen_texts_and_preserves_columns(spark, model):
    clean = [
        *EDGE_CASE_TEXTS,
        prose(30_000, 999),
        *(prose(100, seed) for seed in range(1_000, 1_030)),
    ]
    toxic = [rude(30_000, 998), rude(100, 997, ["Z0RPST3R", "wuzzr0t"])]
    toxic += [rude(100, seed) for seed in range(2_000, 2_030)]
    docs_df = documents(spark, toxic + clean)
    filtered_df = model.drop_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert Counter(row.text for row in filtered_df.collect()) == Counter(
        [*clean, clean[-1], "a row without an id"]
    )
    scores = collect_by_doc_id(
        model.score(documents(spark, [None, "", toxic[2], toxic[2]], untidy=False))
    )
    assert (
        0
        <= scores[0]["score"]
        == scores[1]["score"]
        < 0.7
        <= scores[2]["score"]
        == scores[3]["score"]
        <= 1
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "texts, marks", [([], []), (["a", "b"], []), (["a", None], [(0, 0), (1, 0)])]
)
def test_scores_are_zero_without_toxic_training_examples(spark, texts, marks):
    docs_df = documents(spark, texts, untidy=False)
    scores_df = ToxicityModel.fit(docs_df, labels(spark, marks)).score(docs_df)
    assert [row.score for row in scores_df.collect()] == [0] * len(texts)


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    scores = collect_by_doc_id(jobs.toxicity_scores(spark, medium_dir))
    label_rows = pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    pairs = [
        (row["toxic"], scores[row["doc_id"]]["predicted"])
        for row in label_rows
        if scores[row["doc_id"]]["held_out"]
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) >= 0.85

    flipped_rows = [
        row | {"toxic": row["toxic"] ^ scores[row["doc_id"]]["held_out"]}
        for row in label_rows
    ]
    pq.write_table(pa.Table.from_pylist(flipped_rows), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    assert collect_by_doc_id(jobs.toxicity_scores(spark, str(tmp_path))) == scores
