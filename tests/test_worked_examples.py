"""Tests comparing reports on a small synthetic dataset with hand-calculated values."""

import math

import pandas as pd
import pytest
from pytest import approx

from tests.support import make_profile_rows, write_tables
from tiercraft.cli import find_jobs

COMMITS = [1, 2, 3, 4, 100, None]
TIERS = [0, 0, 1, 2, 2, 2]
# The SVM predicts 0, 1, 1, 1 for the first four profiles; the GBM predicts 0, 0, 1 for the first three.
PREDICTIONS = [
    (1, "svm", 0.5, 0.5, 0.0),
    (1, "svm", 0.5, 0.5, 0.0),
    (2, "svm", 0.0625, 0.75, 0.1875),
    (3, "svm", 0.0, 1.0, 0.0),
    (4, "svm", 0.0, 1.0, 0.0),
    (1, "gbm", 1.0, 0.0, 0.0),
    (2, "gbm", 1.0, 0.0, 0.0),
    (3, "gbm", 0.0, 1.0, 0.0),
    (4, "gbm", math.nan, 0.0, 1.0),
    (1, "mlp", 0.0, 0.0, 1.0),
]
REPOS = [
    (1, 1, 5, True, None, "é😀", ["b", "a", "a", None], ["x", "X"]),
    (2, 1, None, None, True, None, ["a"], ["x", None]),
    (3, 1, 2, True, False, " abc", None, None),
    (4, None, 99, True, True, "", ["z"], ["z"]),
]
HISTORY = [
    (1, 1, "b", 0.5),
    (2, 1, "a", 0.5),
    (3, 4, "c", 0.75),
    (4, 5, "d", 0.625),
    (5, None, "e", math.nan),
]
LOG_COMMITS = pd.Series([math.log(n + 1) for n in COMMITS[:5]])
BIN_WIDTH = (LOG_COMMITS.max() - LOG_COMMITS.min()) / 55
FIRST_BIN_Z = (
    LOG_COMMITS.min() + BIN_WIDTH / 2 - LOG_COMMITS.mean()
) / LOG_COMMITS.std()
COMMITS_FILTER = "column_name = 'total_commits'"

# Job name -> (row filter, expected trailing columns of the matching rows in sort order).
EXAMPLES = {
    "soft_vote": ("true", [(1, 4 / 7, 1 / 7, 2 / 7, 0)]),
    "tier_confidence": (
        "model_name = 'svm' AND row_id < 3",
        [
            (1, "svm", 0, "Beginner", 0.5, 0.5, 0.5, 0.0),
            (2, "svm", 1, "Intermediate", 0.75, 0.062, 0.75, 0.188),
        ],
    ),
    "score_summary": (
        "true",
        [(name, 1, 70.8, 70.8, 70.8, 0.571, 0.0) for name in ("All", "Beginner")],
    ),
    "classification_report": (
        "model_name = 'svm'",
        [
            ("Beginner", 1, 1 / 2, 2 / 3, 2),
            ("Expert", 0, 0, 0, 1),
            ("Intermediate", 1 / 3, 1, 1 / 2, 1),
            ("accuracy", 1 / 2, 1 / 2, 1 / 2, 4),
            ("macro", 4 / 9, 1 / 2, 7 / 18, 4),
            ("weighted", 7 / 12, 1 / 2, 11 / 24, 4),
        ],
    ),
    "confusion_matrix": (
        "predicted = 1 AND actual != 1 AND model_name != 'mlp'",
        [
            ("gbm", 0, 1, 0, 0.0, 0),
            ("gbm", 2, 1, 0, None, 0),
            ("svm", 0, 1, 1, 0.5, 1),
            ("svm", 2, 1, 1, 1.0, 1),
        ],
    ),
    "per_class_comparison": (
        "model_name = 'gbm'",
        [(0, 2, 1, 1, 1 / 3, 1 / 2), (1, 1, 1, 1, 1 / 3, 0), (2, 0, 0, 0, 0, 0)],
    ),
    "majority_baseline": ("model_name = 'svm'", [(2, 0.3889, 0.1333, 0.2556)]),
    "failure_explanation": (
        "feature_name = 'log_total_commits'",
        [
            (
                0,
                1,
                math.log(3),
                (math.log(3) - LOG_COMMITS[:4].mean()) / LOG_COMMITS[:4].std(),
                "near_average",
            ),
            (
                2,
                1,
                math.log(5),
                (math.log(5) - LOG_COMMITS[:4].mean()) / LOG_COMMITS[:4].std(),
                "well_above",
            ),
        ],
    ),
    "skewness_report": (COMMITS_FILTER, [(5, 2.232, 4.987, True, 1)]),
    "normal_fit": (
        f"{COMMITS_FILTER} AND bin_low < 0.7",
        [
            (
                1,
                5
                * BIN_WIDTH
                * math.exp(-(FIRST_BIN_Z**2) / 2)
                / LOG_COMMITS.std()
                / math.sqrt(2 * math.pi),
                0,
            )
        ],
    ),
    "iqr_outliers": (COMMITS_FILTER, [(2, 4, 0, 10, 1)]),
    "box_stats": (
        f"{COMMITS_FILTER} AND group_name IN ('All', 'Expert')",
        [("All", 5, 1, 2, 3, 4, 4, 1), ("Expert", 2, 4, 28, 52, 76, 100, 0)],
    ),
    "column_profile": (
        "column_no < 3",
        [
            ("developer_id", 1, "string", 0, 6, None, "dev_1"),
            ("total_commits", 2, "bigint", 1, 5, 1, None),
        ],
    ),
    "repo_rollup": (
        "true",
        [(1, 3, 7, 2 / 3, 0, 0, 1 / 3, 2, 2), (2, 0, 0, 0, 0, 0, 0, 0, 0)],
    ),
    "language_rollup": (
        "true",
        [(1, 2, "a,b", "a", 0.9183, 1), (2, 0, "", "Unknown", 0, 0)],
    ),
    "model_leaderboard": (
        "true",
        [
            (4, False, 0.25),
            (3, False, 0.25),
            (1, True, 0),
            (2, False, 0.125),
            (5, False, None),
        ],
    ),
    "phase_trajectory": (
        "true",
        [
            (1, "a", 0.5, None, 0),
            (4, "c", 0.75, 0.25, 0.25),
            (5, "d", 0.625, -0.125, 0.125),
        ],
    ),
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    def to_records(columns, rows):
        return [dict(zip(columns.split(), row, strict=True)) for row in rows]

    return write_tables(
        tmp_path_factory.mktemp("examples"),
        dev_profiles=make_profile_rows(
            *to_records("total_commits developer_tier", zip(COMMITS, TIERS))
        ),
        model_outputs=to_records("row_id model_name p0 p1 p2", PREDICTIONS),
        model_history=to_records("entry_id phase_no model_name f1_macro", HISTORY),
        dev_accounts=to_records("account_id", [(1,), (2,)]),
        dev_repos=to_records(
            "repo_id owner_id stars has_readme is_fork repo_description language_names framework_names",
            REPOS,
        ),
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", EXAMPLES)
def test_report_matches_hand_calculated_values(spark, example_dir, name):
    condition, expected = EXAMPLES[name]
    report_df = find_jobs()[name](spark, example_dir)
    actual = [
        row[-len(expected[0]) :]
        for row in report_df.where(condition).orderBy(*report_df.columns).collect()
    ]
    assert actual == [approx(row, abs=1e-8) for row in expected]


def test_z_scores_use_sample_standard_deviation(spark, example_dir):
    # The mean is 22 and the sum of squared deviations is 7,610.
    scores = (
        find_jobs()["profile_zscores"](spark, example_dir).orderBy("row_id").collect()
    )
    assert [row.z_total_commits for row in scores] == [
        -0.481,
        -0.459,
        -0.436,
        -0.413,
        1.788,
        None,
    ]
    assert {row.z_total_repos for row in scores} == {0}
