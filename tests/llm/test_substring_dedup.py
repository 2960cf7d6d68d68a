import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    split_words,
)
from tiercraft.llm.substring_dedup import find_longest_repeats, remove_repeated_spans


def brute_force_substring_dedup(texts, window_size):
    seen, results = set(), {}
    for doc_id in sorted(texts):
        words, removed = split_words(texts[doc_id]), set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                removed.update(range(start, start + window_size))
            seen.add(window)
        results[doc_id] = (
            len(words),
            len(removed),
            " ".join(word for i, word in enumerate(words) if i not in removed),
        )
    return results


def summarise_cleaned(cleaned):
    return {
        doc_id: (row["n_words"], row["n_removed"], row["text"])
        for doc_id, row in cleaned.items()
    }


def test_removes_duplicate_spans_and_keeps_first_occurrence(spark):
    passage = prose(60, 0).split()
    texts = dict(enumerate(EDGE_CASE_TEXTS, 100)) | {
        -(2**62): " ".join(["before", *passage, "after"]),
        2**62: "\n".join(["other", *passage[5:45], "end"]),
        3: " ".join(passage[:19]),
        4: " ".join(passage[:20]).upper(),
        5: "la " * 50,
        6: f"{prose(40_000, 6)} {' '.join(passage[40:])}",
        7: prose(30, 7),
    }
    cleaned = collect_by_doc_id(
        remove_repeated_spans(documents(spark, texts), bucket_bytes=50_000)
    )
    assert summarise_cleaned(cleaned) == brute_force_substring_dedup(texts, 20)
    assert (
        cleaned[2**62]["spans"] == [{"start": 1, "end": 41}]
        and cleaned[2**62]["text"] == "other end"
    )
    assert [cleaned[doc_id]["n_removed"] for doc_id in range(3, 8)] == [0, 0, 49, 20, 0]


@pytest.mark.side_by_side
@pytest.mark.parametrize("window, shortest, scans", [(8, 1, 1), (12, 3, 3), (7, 5, 2)])
def test_dense_repeats_match_brute_force(spark, window, shortest, scans):
    texts = {i * 37 % 101: prose(i % 60, i % 80, vocabulary=2) for i in range(101)}
    cleaned_df = remove_repeated_spans(
        documents(spark, texts),
        window,
        shortest=shortest,
        scans=scans,
        bucket_bytes=3_000,
    )
    assert summarise_cleaned(
        collect_by_doc_id(cleaned_df)
    ) == brute_force_substring_dedup(texts, window)


@pytest.mark.side_by_side
@pytest.mark.parametrize("texts", [{}, {1: None}, {1: prose(50, 1), 2: prose(7, 1)}])
def test_handles_tables_without_duplicate_windows(spark, texts):
    assert summarise_cleaned(
        collect_by_doc_id(remove_repeated_spans(documents(spark, texts)))
    ) == brute_force_substring_dedup(texts, 20)


def test_window_size_doubles_until_no_candidates_remain(spark):
    passage = prose(45, 0).split()
    texts = {
        n: " ".join([f"before{n}", *passage[:n], f"after{n}"])
        for n in (4, 5, 19, 20, 39, 40, 45)
    }
    texts |= {50: "la " * 21} | dict(enumerate([*EDGE_CASE_TEXTS, prose(30, 1)], 100))
    actual = {
        doc_id: row["longest"]
        for doc_id, row in collect_by_doc_id(
            find_longest_repeats(documents(spark, texts))
        ).items()
    }
    assert actual == dict.fromkeys(texts, 0) | {
        5: 5,
        19: 10,
        20: 20,
        39: 20,
        40: 40,
        45: 40,
        50: 20,
    }


def test_empty_table_has_no_longest_repeat(spark):
    assert find_longest_repeats(documents(spark, [])).collect() == []
