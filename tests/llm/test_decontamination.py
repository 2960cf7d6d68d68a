import random
import re

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, documents, prose
from tiercraft import storage
from tiercraft.llm import decontamination
from tiercraft.llm.decontamination import ContainmentConfig, find_contamination


def words_of(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def word_ngrams(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def brute_force_contamination(texts, items, config):
    """Compute the expected contamination by comparing every text window with every benchmark passage."""
    passages = [
        (item_id, passage)
        for item_id, text in items
        if (words := words_of(text))
        for passage in word_ngrams(words, min(len(words), config.window or len(words)))
    ]
    expected = {}
    for doc_id, words in enumerate(map(words_of, texts)):
        hit_positions, matched_ids, containment_scores = set(), set(), [0.0]
        doc_shingles = {
            width: word_ngrams(words, width)
            for width in range(1, config.shingle_words + 1)
        }
        for item_id, passage in passages:
            width = min(len(passage), config.shingle_words)
            passage_shingles = set(word_ngrams(passage, width))
            for start in range(max(len(words) - len(passage), 0) + 1):
                window_shingles = doc_shingles[width][
                    start : start + len(passage) - width + 1
                ]
                n_shared = len(passage_shingles.intersection(window_shingles))
                in_order = config.percent < 100 or window_shingles == word_ngrams(
                    passage, width
                )
                if in_order and 100 * n_shared >= config.percent * len(
                    passage_shingles
                ):
                    matches = [
                        pos
                        for pos, shingle in enumerate(window_shingles, start)
                        if shingle in passage_shingles
                    ]
                    hit_positions.update(range(matches[0], matches[-1] + width))
                    matched_ids.add(item_id)
                    containment_scores.append(n_shared / len(passage_shingles))
        boundaries = sorted(hit_positions ^ {pos + 1 for pos in hit_positions})
        spans = [
            {"start": start, "end": end}
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        match_summary = {
            "item_ids": sorted(matched_ids - {None}),
            "share": max(containment_scores),
        }
        expected[doc_id] = {
            "n_words": len(words),
            "spans": spans,
            "n_hit": len(hit_positions),
            **match_summary,
        }
    return expected


def benchmark(spark, items):
    df = spark.createDataFrame(items, "item_id long, text string")
    return df.selectExpr("*", "1 AS passage", "2 AS words", "3 AS doc_id")


def slice_words(text, start, stop):
    return " ".join(text.split()[start:stop])


def make_contaminated_corpus():
    first = prose(40, 1)
    second = prose(25, 2)
    prefix = "Answer the following question in one word, if you can"
    items = [
        (1, first),
        (1, first),
        (2, second),
        (10, f"{prefix}: {prose(8, 3)}"),
        (9, f"{prefix}. {prose(8, 4)}"),
    ]
    items += [
        (3, "Größe 42?"),
        (4, "one"),
        (5, "la " * 12),
        (6, "a b c a b c a b c a"),
        (2, prose(7, 5)),
    ]
    items += [(None, prose(12, 6)), (7, None), (8, " ?! ")]
    texts = [
        *EDGE_CASE_TEXTS,
        first.upper(),
        f"{prose(30, 7)} {first.replace(' ', ' -- ')} {prose(5, 8)}, {second}",
    ]
    texts += [
        slice_words(first, 3, 12),
        slice_words(first, 3, 13),
        slice_words(first, 30, 40),
        prefix,
        prose(12, 6),
        prose(7, 5),
    ]
    texts += [
        f"{slice_words(first, 0, 20)} changed {slice_words(first, 21, 40)}",
        f"{slice_words(second, 0, 22)} {prose(9, 9)}",
    ]
    texts += [
        "größe_42 GRÖSSE 42",
        "la " * 9,
        "la " * 30,
        "b c a b c a b c a b",
        f"{prose(3_000, 10)} {second}",
    ]
    return texts, items


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "rule",
    [
        ContainmentConfig(),
        ContainmentConfig(None, 75),
        ContainmentConfig(12, 50, 3),
        ContainmentConfig(None),
    ],
)
def test_contamination_matches_brute_force(spark, rule):
    texts, items = make_contaminated_corpus()
    actual = collect_by_doc_id(
        find_contamination(documents(spark, texts), benchmark(spark, items), rule)
    )
    assert actual == brute_force_contamination(texts, items, rule)
    assert 5 < sum(row["n_hit"] > 0 for row in actual.values()) < len(texts) - 5


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "rule", [ContainmentConfig(6, 100, 2), ContainmentConfig(None, 70, 3)]
)
def test_pruning_has_no_false_negatives_with_small_vocabulary(spark, rule):
    rng = random.Random(0)
    texts = [prose(rng.randrange(60), seed, vocabulary=3) for seed in range(60)]
    items = [
        (item_id, prose(rng.randrange(2, 14), 100 + item_id, vocabulary=3))
        for item_id in range(12)
    ]
    result_df = find_contamination(
        documents(spark, texts), benchmark(spark, items), rule
    )
    assert collect_by_doc_id(result_df) == brute_force_contamination(texts, items, rule)


def test_saturated_prefilter_and_salted_joins_preserve_results(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(decontamination, "_SCREEN_SLOTS", 1)
    monkeypatch.setattr(decontamination, "_BROADCAST_BYTES", -1)
    texts, items = make_contaminated_corpus()
    texts += [f"{items[0][1]} {i}" for i in range(20)]
    result_df = find_contamination(
        documents(spark, texts, untidy=False), benchmark(spark, items)
    )
    assert collect_by_doc_id(result_df) == brute_force_contamination(
        texts, items, ContainmentConfig()
    )


def test_common_phrase_adds_no_candidates_and_plans_have_no_python_udfs(
    spark, monkeypatch
):
    phrase = "as far as we can tell"
    plans = []
    window_counts = []
    original_verify = decontamination._verified
    original_write = storage._write_and_reopen

    def count_windows(windows_df, *args):
        window_counts.append(windows_df.count())
        return original_verify(windows_df, *args)

    def capture_plan(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df, *args)

    monkeypatch.setattr(decontamination, "_verified", count_windows)
    monkeypatch.setattr(storage, "_write_and_reopen", capture_plan)
    item = f"{phrase} {prose(4, 0)}"
    texts = [
        f"{prose(100_000, 1)} {item}",
        *(f"{phrase} {prose(20, seed)}" for seed in range(2, 200)),
    ]
    actual = collect_by_doc_id(
        find_contamination(documents(spark, texts), benchmark(spark, [(1, item)]))
    )
    assert window_counts == [1] and actual[0]["spans"] == [
        {"start": 100_000, "end": 100_010}
    ]
    assert not re.search(
        "EvalPython|InArrow|InPandas|Cartesian|NestedLoop", "".join(plans)
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "texts, items", [([], [(1, "a b")]), (["a b", None], []), ([], [])]
)
def test_empty_tables(spark, texts, items):
    result_df = find_contamination(documents(spark, texts), benchmark(spark, items))
    assert collect_by_doc_id(result_df) == brute_force_contamination(
        texts, items, ContainmentConfig()
    )


@pytest.mark.parametrize(
    "settings", [{"window": 0}, {"percent": 0}, {"percent": 101}, {"shingle_words": 0}]
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        ContainmentConfig(**settings)
