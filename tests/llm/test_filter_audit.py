import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, prose, split_words
from tests.support import assert_same_rows, records
from tiercraft.llm import jobs
from tiercraft.llm.filter_audit import audit_filters, removal_steps


def reference_filter_audit(rows, filter_names, loss_columns, separator=""):
    """Compute the expected audit by applying every permutation of the filters.

    Each row holds a group key (``part``), the set of filters it fails (``failed``) and a value for each loss column.
    """
    audit, total_removed = [], Counter()
    for group in {row["part"] for row in rows}:
        group_rows = [row for row in rows if row["part"] == group]
        for order in permutations(filter_names):
            remaining = group_rows
            for step, name in enumerate(order, 1):
                removed = [row for row in remaining if name in row["failed"]]
                remaining = [row for row in remaining if name not in row["failed"]]
                total_removed[group, name] += len(removed)
                audit.append(
                    {
                        "part": group,
                        "filter_order": separator.join(order),
                        "step": step,
                        "filter": name,
                    }
                    | {"kept": len(remaining), "removed": len(removed)}
                    | {
                        "redundant": sum(name in row["failed"] for row in group_rows)
                        - len(removed)
                    }
                    | {
                        "unique_fails": sum(
                            row["failed"] == {name} for row in group_rows
                        )
                    }
                    | {
                        column: sum(row[column] or 0 for row in removed)
                        for column in loss_columns
                    }
                )
    return [
        row | {"shapley": total_removed[row["part"], row["filter"]]} for row in audit
    ]


def evaluate_filters(docs, labels):
    for doc_id, lang, text in docs:
        text, words = text or "", split_words(text)
        same_text_ids = [
            i
            for i, _, other_text in docs
            if (other_text or "") == text and None not in (i, doc_id)
        ]
        failures = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search("[#$%&*|]", text),
            "E": any(other_id < doc_id for other_id in same_text_ids),
        }
        doc_labels = [
            label for label in labels if label[0] == doc_id and doc_id is not None
        ]
        yield {
            "part": lang or "",
            "failed": {name for name, failed in failures.items() if failed},
            "good_lost": any(label[1] == 1 for label in doc_labels),
            "toxic_lost": any(label[2] == 1 for label in doc_labels),
        }


def assert_job_matches_reference(spark, data_dir, docs, labels):
    docs_df = spark.createDataFrame(docs, "doc_id long, lang string, text string")
    docs_df.selectExpr("*", "1 AS part", "2 AS mask", "3 AS n_words").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    labels_df.selectExpr("*", "'xx' AS lang").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    expected = reference_filter_audit(
        list(evaluate_filters(docs, labels)), "ABCDE", ["good_lost", "toxic_lost"]
    )
    assert_same_rows(records(jobs.filter_interactions(spark, str(data_dir))), expected)


def make_mixed_corpus():
    vocab = [f"w{i}" for i in range(100)]
    texts = [
        *EDGE_CASE_TEXTS,
        prose(30_000, 0, 10**6),
        "A23456789é",
        "A2345678é",
        "ÉÉÉ",
        "a | b",
        "Word word " * 50,
    ]
    texts += [" ".join(words) for words in (vocab, vocab[1:], vocab[:80] + ["w0"] * 20)]
    texts += [
        " ".join(vocab[:79] + ["w0"] * 21),
        " ".join(vocab).upper() + " $",
        "AA# " * 3,
    ]
    rng, texts = random.Random(0), texts * 2 + [texts[-1]] * 20
    docs = [
        (90 - i, rng.choice(["en", "de", None, ""]), text)
        for i, text in enumerate(texts)
    ]
    labels = [
        (doc_id, rng.choice([0, 1, 1, None]), rng.choice([0, 1, 2]))
        for doc_id, _, _ in docs[::2] + docs[::3]
    ]
    return [*docs, docs[-1], (None, "fr", texts[3])], [
        *labels,
        (None, 1, 1),
        (999, 1, 1),
    ]


def test_removal_steps_returns_first_failing_step():
    failures = np.array([[0, 0, 0], [1, 0, 0], [0, 1, 1]], bool)
    orders = np.array([[0, 1, 2], [1, 2, 0], [2, 0, 1]])
    assert removal_steps(failures, orders).tolist() == [[3, 3, 3], [0, 2, 1], [1, 0, 0]]


def test_job_matches_reference_for_all_filter_orders(spark, tmp_path):
    assert_job_matches_reference(spark, tmp_path, *make_mixed_corpus())


def test_shuffle_joins_preserve_results(spark, tmp_path, no_broadcasts):
    assert_job_matches_reference(spark, tmp_path, *make_mixed_corpus())


@pytest.mark.parametrize("docs", [[], [(1, None, None)]])
def test_empty_tables(spark, tmp_path, docs):
    assert_job_matches_reference(spark, tmp_path, docs, [])


@pytest.mark.side_by_side
@pytest.mark.parametrize("divisors", [(2,), (2, 3, 4, 5, 7, 11)])
def test_audit_is_exact_for_custom_filters_and_large_losses(spark, divisors):
    numbers = [None, *range(1, 60)]
    df = spark.createDataFrame([(n,) for n in numbers], "mask long")
    fail_conditions = {
        f"by_{divisor}": F.col("mask") % divisor == 0 for divisor in divisors
    }
    audit_df = audit_filters(
        df, fail_conditions, F.lit(None), {"tokens lost": F.col("mask") + 2**54}
    )
    failed_filters = [
        {f"by_{divisor}" for divisor in divisors if n and n % divisor == 0}
        for n in numbers
    ]
    rows = [
        {"part": "", "failed": names, "tokens lost": n and n + 2**54}
        for n, names in zip(numbers, failed_filters)
    ]
    assert_same_rows(
        records(audit_df),
        reference_filter_audit(rows, fail_conditions, ["tokens lost"], ","),
    )


@pytest.mark.parametrize("n_filters, losses", [(0, []), (9, []), (2, ["kept"])])
def test_rejects_invalid_filter_count_or_reserved_loss_name(spark, n_filters, losses):
    fail_conditions = {str(i): F.lit(True) for i in range(n_filters)}
    with pytest.raises(ValueError):
        audit_filters(
            spark.range(1), fail_conditions, F.lit(""), dict.fromkeys(losses, F.lit(1))
        )
