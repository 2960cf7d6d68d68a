"""Tests comparing profile and prediction reports on five synthetic rows with hand-calculated values."""

import datetime as dt
import math

import pytest
from pytest import approx

from tests.support import make_profile_rows, write_tables
from tiercraft.cli import find_jobs

COLUMNS = {
    "developer_id": ["a", "b", "c", "c", None],
    "developer_tier": [0, 0, 2, 2, 7],
    "profile_type": ["x", None, "x", "x", "X"],
    "total_commits": [0, 1, 3, 3, 7],
    "has_tests_pct": [0.0, 0.0, 0.5, 0.5, 1.0],
    "language_entropy": [1.0, 3.0, 4.0, 4.0, math.nan],
    "activity_decay_lambda": [-0.01, None, 0.02, 0.02, -1.0],
    "commit_trend_slope": [0.0, 1.0, 2.0, 2.0, 3.0],
    "languages_used": ["b,b, a", "", "a", "a", None],
}
# The SVM overpredicts the first profile's tier and underpredicts the third's; the GBM outputs NaN for the second.
PREDICTIONS = [(1, "svm", 0, 0.5, 0.5)] * 2 + [
    (2, "svm", 1, 0, 0),
    (3, "svm", 0.6, 0, 0.4),
    (4, "svm", 0, 0, 1),
]
PREDICTIONS += [
    (5, "svm", 0, 0, 1),
    (2, "gbm", math.nan, 1, 0),
    (1, "SVM", 1, 0, 0),
    (9, "svm", 1, 0, 0),
]

# Job name -> (row filter, columns to select, expected rows).
EXPECTED = {
    "preview_rows": ("true", "row_id, developer_id", [(1, "a"), (2, "b"), (3, "c")]),
    "dataset_overview": ("true", "*", [(5, 30, 5, 1, 1, 0)]),
    "profile_load_report": ("true", "*", [(5, 30, 5, 1, 2, 0, 2, 40, 0, 40)]),
    "describe_columns": (
        "column_name = 'language_entropy'",
        "* EXCEPT (column_name)",
        [(4, 3, math.sqrt(2), 1, 2.5, 3.5, 4, 4)],
    ),
    "signal_coverage": (
        "true",
        "signal_id, is_present, n_filled, dimension_expected, dimension_present",
        [(0, True, 4, 2, 1), (1, False, None, 2, 1), (2, True, 4, 1, 1)],
    ),
    "top_languages": (
        "true",
        "*",
        [(1, "a", 2), (2, "b", 2), (3, "", 1), (4, " a", 1), (5, "nan", 1)],
    ),
    "class_balance": (
        "true",
        "* EXCEPT (tier_name)",
        [
            (0, 2, 50, 1, 0.5, False),
            (1, 0, 0, None, 0.5, False),
            (2, 2, 50, 1, 0.5, False),
        ],
    ),
    "cohort_distribution": (
        "true",
        "*",
        [(None, 1, 20, 1, 0, 0, 0), ("X", 1, 20, 0, 0, 0, 1), ("x", 3, 60, 1, 0, 2, 0)],
    ),
    "tier_stats": (
        "column_name = 'language_entropy'",
        "* EXCEPT (column_name)",
        [(0, 2, 2, math.sqrt(2), 1, 2), (2, 2, 4, 0, 0, 4)],
    ),
    "tier_gap": (
        "true",
        "*",
        [("has_tests_pct", 0, 0.5, 500), ("language_entropy", 2, 4, 2)],
    ),
    "growth_shares": ("true", "*", [(0, 2, -0.01, 50, 50), (2, 2, 0.02, 0, 0)]),
    "growth_quadrants": (
        "n_rows > 0",
        "*",
        [(0, True, False, 1, 1), (2, False, True, 2, 1)],
    ),
    # The cleaned values are 0, 1, 3 and 6.88 (capped); their second and third central moments are 6.9352 and 11.7003.
    "log_effect_report": (
        "column_name = 'total_commits'",
        "round(skew_before, 3), n_invalid, verdict",
        [(round(11.7003 / 6.9352**1.5 * math.sqrt(12) / 2, 3), 0, "fixed")],
    ),
    "attach_predictions": (
        "true",
        "row_id, tier_svm, tier_gbm",
        [(1, 1, None), (2, 0, None), (3, 0, None), (4, 2, None), (5, 2, None)],
    ),
    "cohort_error_rates": (
        "true",
        "*",
        [
            ("SVM", "x", 1, 0, 0, 0),
            ("svm", None, 1, 0, 0, 0),
            ("svm", "x", 3, 1, 1, 2 / 3),
        ],
    ),
    "failure_rows": (
        "true",
        "row_id, actual, predicted, error_kind, log_total_commits",
        [(1, 0, 1, "over", 0), (3, 2, 0, "under", math.log(4))],
    ),
    # An inactive account has one language and neutral growth: 0.25 * 0.3 / 15 + 0.1 * 0.5.
    "activity_tier_summary": (
        "true",
        "* EXCEPT (tier_name)",
        [(0, 1, 0.055, 0), (1, 0, None, None), (2, 0, None, None)],
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    signals = [
        ("language_entropy", "skill"),
        ("Language_Entropy", "skill"),
        ("consistency_index", None),
    ]
    return write_tables(
        tmp_path_factory.mktemp("reports"),
        dev_profiles=make_profile_rows(
            *(dict(zip(COLUMNS, row)) for row in zip(*COLUMNS.values()))
        ),
        model_outputs=[
            dict(zip(("row_id", "model_name", "p0", "p1", "p2"), prediction))
            for prediction in PREDICTIONS
        ],
        signal_catalog=[
            {
                "signal_id": signal_id,
                "signal_name": name,
                "dimension_name": dimension,
                "is_engineered": False,
            }
            for signal_id, (name, dimension) in enumerate(signals)
        ],
        dev_accounts=[
            {"account_id": 1, "login": "idle", "created_at": dt.datetime(2020, 1, 1)}
        ],
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_calculated_values(spark, data_dir, name):
    condition, columns, expected = EXPECTED[name]
    report_df = find_jobs()[name](spark, data_dir)
    actual_df = spark.sql(
        f"SELECT {columns} FROM {{report}} WHERE {condition} ORDER BY ALL",
        report=report_df,
    )
    assert [tuple(row) for row in actual_df.collect()] == [
        approx(row) for row in expected
    ]
