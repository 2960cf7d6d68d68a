"""Example-based tests for cleaning, feature engineering and scoring."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import profiles, records
from tiercraft.functions import languages
from tiercraft.functions.numeric import round_half_even
from tiercraft.functions.tiers import tier_from_score
from tiercraft.operators import encoding, features, scoring
from tiercraft.operators.cleaning import Cleaning
from tiercraft.operators.scaling import Scaler
from tiercraft.session import create_local_dataframe


def test_features_and_rule_score_for_single_profile(spark):
    profile_df = profiles(spark, {})
    actual = (
        records(features.build_extended_matrix(profile_df))[0]
        | records(features.engineer_features(profile_df))[0]
    )
    actual |= records(scoring.rule_scores(profile_df))[0]
    expected = {
        "commit_velocity": 3.1847,
        "recency_score": 0.1796,
        "repos_per_year": 3.0,
        "pr_merge_rate": 0.6,
        "execution_quality": 0.5,
        "impact_weight": 10.0849,
        "profile_completeness": 2,
        "growth_momentum": 0.5,
        "consistency_index": 0.8333,
        "tech_diversity": 0.7925,
        "quality_volume_ratio": 0.7916,
        "collab_index": 1.4824,
        "recent_activity_ratio": 2.1094,
        "score": 0.4733,
        "tier_name": "Intermediate",
    }
    assert {name: actual[name] for name in expected} == expected


def test_round_half_even_matches_numpy_on_ties(spark):
    ties_df = spark.range(-2000, 2000).select(((F.col("id") + 0.5) / 10_000).alias("x"))
    rounded_pdf = ties_df.select(
        "x", round_half_even(F.col("x"), 4).alias("y")
    ).toPandas()
    assert (rounded_pdf.y == np.round(rounded_pdf.x, 4)).all()


def test_derives_features_from_language_list(spark):
    expected = {
        None: (1, 1, "Unknown", 0.0),
        "": (1, 1, "Unknown", 0.0),
        "a,a,a": (1, 3, "a", 0.0),
        "c,b,a": (3, 3, "c", 1.585),
        "a,b,a,c": (3, 4, "a", 1.5),
        "a, a": (2, 2, "a", 1.0),
        ",a": (2, 2, "", 1.0),
        ",".join(map(str, range(2**16))): (2**16, 2**16, "0", 15.9999),
    }
    languages_df = create_local_dataframe(
        spark, [(text,) for text in expected], "s string"
    )
    actual_df = languages_df.select(
        "s",
        languages.language_count("s"),
        languages.language_count("s", distinct=False),
        languages.primary_language(languages_df.s),
        languages.shannon_entropy("s"),
    )
    assert {text: tuple(signals) for text, *signals in actual_df.collect()} == expected


def test_score_at_threshold_maps_to_higher_tier(spark):
    scores_df = create_local_dataframe(
        spark, [(0.3299,), (0.33,), (0.5999,), (0.6,), (None,)], "s double"
    )
    assert [
        tier for (tier,) in scores_df.select(tier_from_score(scores_df.s)).collect()
    ] == [0, 1, 1, 2, None]


def test_blended_score_for_single_beginner_profile(spark):
    batch_df = features.build_extended_matrix(profiles(spark, {})).selectExpr(
        "*", "0.4D AS p0", "0.4D AS p1", "0.2D AS p2"
    )
    (actual,) = records(scoring.blended_scores(batch_df))
    assert (actual["score"], actual["tier_name"], actual["confidence"]) == (
        70.8,
        "Beginner",
        0.4,
    )


def test_preserves_existing_columns_and_skips_features_with_missing_inputs(
    spark, caplog
):
    existing = {
        "language_count": 9,
        "profile_completeness": 8,
        "primary_language_encoded": 7,
    }
    profile_df = (
        profiles(spark, {})
        .drop("stars_received")
        .withColumns({k: F.lit(v) for k, v in existing.items()})
    )
    features_df = features.engineer_features(profile_df)
    assert features_df.select(*existing).first().asDict() == existing
    skipped = set(features.BASE_FEATURES) - set(
        features.available_features(features_df, features.BASE_FEATURES)
    )
    assert skipped == {"log_stars_received", "impact_weight"}
    assert "log_stars_received, impact_weight" in caplog.text


def test_extreme_counts_do_not_overflow(spark):
    max_counts = {
        name: 2**63 - 1
        for name in (
            "total_commits",
            "pull_requests_merged",
            "issues_closed",
            "total_repos",
        )
    }
    profile_df = profiles(
        spark,
        max_counts
        | {"has_bio": 2**31 - 1, "framework_count": 2**31 - 1, "years_active": 1e308},
    )
    for matrix_df in (
        features.build_extended_matrix(profile_df),
        features.build_training_matrix(profile_df),
    ):
        assert all(math.isfinite(value) for value in matrix_df.first())
    assert scoring.rule_scores(profile_df).first().work_dim == 1


def test_outliers_are_capped_after_dropping_rows_and_before_filling_nulls(spark):
    inactive = {"total_commits": 0, "stars_received": 0, "total_repos": 1}
    overrides = [{"total_commits": count} for count in (1, 2, 2, 3, 100, None)]
    cleaning = Cleaning.of(
        profiles(
            spark,
            *overrides,
            inactive,
            {"developer_id": "dev_1", "total_commits": 10**6},
        )
    )
    assert [
        row["total_commits"] for row in records(cleaning.rows(), "row_id")
    ] == pytest.approx([1, 2, 2, 3, 96.12, 0])


@pytest.mark.parametrize("limit", [100, 2], ids=["broadcast", "salted"])
def test_language_codes_follow_code_point_order_after_save_and_load(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(encoding, "BROADCAST_LIMIT", limit)
    names = ["b", "B", None, "𝒳", "ﬁ", "b", "unseen"]
    profiles_df = profiles(spark, *[{"primary_language": name} for name in names])
    encoding.LanguageCodes.fit(profiles_df.where("row_id < 7")).save(str(tmp_path))
    encoded_rows = records(
        encoding.LanguageCodes.load(spark, str(tmp_path)).transform(profiles_df),
        "row_id",
    )
    assert [row["primary_language_encoded"] for row in encoded_rows] == [
        1,
        0,
        2,
        4,
        3,
        1,
        5,
    ]


def test_scaler_uses_population_stddev(spark, tmp_path):
    scaler = Scaler.fit(
        create_local_dataframe(
            spark, [(v, 0.1) for v in (1, 2, 2, 3, 100)], "a long, b double"
        ),
        ["b", "a"],
    )
    assert scaler.means == [0.1, 21.6] and scaler.deviations == pytest.approx(
        [1, 39.2051], abs=1e-4
    )
    scaler.save(spark, f"{tmp_path}/scaler.json")
    assert Scaler.load(spark, f"{tmp_path}/scaler.json") == scaler


def test_conform_features_logs_added_and_dropped_columns(spark, caplog):
    df = create_local_dataframe(
        spark, [(1, 0, math.nan, "x")], "row_id long, a long, b double, c string"
    )
    assert tuple(features.conform_features(df, ["b", "z", "a"]).first()) == (
        1,
        [0.0, 0.0, 0.0],
        2,
    )
    assert "['z']" in caplog.text and "['c']" in caplog.text
    assert tuple(features.conform_features(df, []).first()) == (1, [], 0)
