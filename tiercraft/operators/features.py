"""Feature engineering. Apart from language encoding, every step is a projection."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercraft.functions import features as formula
from tiercraft.functions.languages import language_count
from tiercraft.functions.numeric import finite_or_default, round_half_even, total
from tiercraft.operators.cleaning import Cleaning
from tiercraft.operators.encoding import LANGUAGE_CODE, LanguageCodes
from tiercraft.operators.reshape import nullify_non_finite, numeric_columns
from tiercraft.schema import ACTIVITY_COUNTS, LABEL, PROFILE_FLAGS, ROW_ID

log = logging.getLogger(__name__)

LOG_TRANSFORM_COLUMNS = (*ACTIVITY_COUNTS, "total_repos")

# Each entry maps a feature name to (formula, *input columns).
_LOG_FORMULAS = {f"log_{name}": (F.log1p, name) for name in LOG_TRANSFORM_COLUMNS}
_RATIO_FORMULAS = {
    "commit_velocity": (formula.commit_velocity, "total_commits", "years_active"),
    "recency_score": (formula.recency_score, "commits_last_90d", "total_commits"),
    "repos_per_year": (formula.repos_per_year, "total_repos", "years_active"),
    "pr_merge_rate": (formula.pr_merge_rate, "pull_requests_merged", "issues_closed"),
    "execution_quality": (
        formula.execution_quality,
        "has_tests_pct",
        "has_readme_pct",
        "has_ci_pct",
    ),
    "impact_weight": (formula.impact_weight, "stars_received", "total_repos"),
    "growth_momentum": (formula.growth_momentum, "commit_trend_slope", "years_active"),
    "consistency_index": (formula.consistency_index, "activity_decay_lambda"),
}
_COMPOSITE_FORMULAS = {
    "tech_diversity": (formula.tech_diversity, "language_entropy", "framework_count"),
    "quality_volume_ratio": (
        formula.quality_volume_ratio,
        "has_tests_pct",
        "has_readme_pct",
        "has_ci_pct",
        "total_commits",
    ),
    "collab_index": (
        formula.collab_index,
        "pull_requests_merged",
        "issues_closed",
        "total_repos",
    ),
    "recent_activity_ratio": (
        formula.recent_activity_ratio,
        "commits_last_90d",
        "total_commits",
        "years_active",
    ),
}

# Feature importance reports treat the language code as a raw feature, since it only encodes a raw column.
ENGINEERED_FEATURES = (
    *_LOG_FORMULAS,
    *_RATIO_FORMULAS,
    "language_count",
    "profile_completeness",
)
DERIVED_COLUMNS = (*ENGINEERED_FEATURES, LANGUAGE_CODE)

# The model inputs, in feature vector order.
BASE_FEATURES = (
    "log_total_commits",
    "log_stars_received",
    "log_pull_requests_merged",
    "log_issues_closed",
    "log_total_repos",
    "commit_velocity",
    "recency_score",
    "repos_per_year",
    "pr_merge_rate",
    "language_entropy",
    "language_count",
    "framework_count",
    "primary_language_encoded",
    "has_readme_pct",
    "has_tests_pct",
    "has_ci_pct",
    "execution_quality",
    "commit_message_avg_len",
    "fork_to_original_ratio",
    "languages_per_repo_avg",
    "impact_weight",
    "profile_completeness",
    "avg_repo_description_len",
    "commit_trend_slope",
    "activity_decay_lambda",
    "years_active",
    "growth_momentum",
    "consistency_index",
)
EXTENDED_FEATURES = (*BASE_FEATURES, "consistency_score", *_COMPOSITE_FORMULAS)
# The extended features, grouped by score dimension.
FEATURE_GROUPS = {
    "work": BASE_FEATURES[:9],
    "skill": (*BASE_FEATURES[9:13], "tech_diversity"),
    "execution": (*BASE_FEATURES[13:18], "consistency_score", "quality_volume_ratio"),
    "thinking": (*BASE_FEATURES[18:23], "collab_index"),
    "growth": (*BASE_FEATURES[23:], "recent_activity_ratio"),
}


def engineer_features(
    profiles: DataFrame, language_codes: LanguageCodes | None = None
) -> DataFrame:
    """Add the ``DERIVED_COLUMNS``, with the ratios rounded to four decimals.

    Features with missing input columns are skipped. Existing language count, completeness and language code
    columns are preserved. If ``language_codes`` is omitted, the encoding is fitted on ``profiles``.
    """
    profiles = nullify_non_finite(profiles)
    feature_exprs = (
        _build_feature_expressions(profiles, _LOG_FORMULAS)
        | _build_feature_expressions(profiles, _RATIO_FORMULAS, places=4)
        | _language_count(profiles)
    )
    flags = [
        F.zeroifnull(name).cast("bigint")
        for name in PROFILE_FLAGS
        if name in profiles.columns
    ]
    if flags and "profile_completeness" not in profiles.columns:
        feature_exprs["profile_completeness"] = total(flags).try_cast("int")
    return _encode_language(profiles.withColumns(feature_exprs), language_codes)


def engineer_extended_features(
    profiles: DataFrame, language_codes: LanguageCodes | None = None
) -> DataFrame:
    """Add the derived columns required by ``EXTENDED_FEATURES``.

    Unlike in ``engineer_features``, ratios are not rounded, a null flag makes completeness null, and the
    language is always re-encoded. Existing composite features are preserved.
    """
    profiles = nullify_non_finite(profiles.drop(LANGUAGE_CODE))
    missing_composites = {
        name: spec
        for name, spec in _COMPOSITE_FORMULAS.items()
        if name not in profiles.columns
    }
    completeness = {
        "profile_completeness": (lambda *flags: total(flags), *PROFILE_FLAGS)
    }
    feature_exprs = _build_feature_expressions(
        profiles, _LOG_FORMULAS | _RATIO_FORMULAS | completeness
    ) | _build_feature_expressions(profiles, missing_composites, places=4)
    return _encode_language(
        profiles.withColumns(feature_exprs | _language_count(profiles)), language_codes
    )


def available_features(df: DataFrame, features: Sequence[str]) -> list[str]:
    """Return the features present in ``df`` and log a warning if any are missing."""
    missing = [name for name in features if name not in df.columns]
    if missing:
        log.warning("Skipping absent features: %s", ", ".join(missing))
    return [name for name in features if name not in missing]


def build_feature_matrix(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = (ROW_ID,)
) -> DataFrame:
    """Select ``keys``, the features in order as doubles, and the label if present.

    Missing, null and non-finite features default to 0.
    """
    numeric_names = numeric_columns(df, without=keys)
    feature_exprs = {
        name: finite_or_default(name, 0.0) if name in numeric_names else F.lit(0.0)
        for name in features
    }
    label_columns = [LABEL] if LABEL in df.columns else []
    return df.withColumns(feature_exprs).select(*keys, *features, *label_columns)


def build_base_matrix(cleaned_df: DataFrame) -> DataFrame:
    """Build the ``BASE_FEATURES`` matrix, with the label, from cleaned profiles."""
    features_df = engineer_features(cleaned_df)
    return build_feature_matrix(
        features_df, available_features(features_df, BASE_FEATURES)
    )


def build_training_matrix(profiles: DataFrame) -> DataFrame:
    """Clean raw profiles and build their feature matrix with ``build_base_matrix``."""
    return build_base_matrix(Cleaning.of(profiles).rows())


def build_extended_matrix(
    profiles: DataFrame,
    language_codes: LanguageCodes | None = None,
    keys: Sequence[str] = (ROW_ID,),
) -> DataFrame:
    """Build the ``EXTENDED_FEATURES`` matrix, with the label, from raw profiles."""
    return build_feature_matrix(
        engineer_extended_features(profiles, language_codes), EXTENDED_FEATURES, keys
    )


def conform_features(
    df: DataFrame, expected: Sequence[str], key: str = ROW_ID
) -> DataFrame:
    """Assemble each row's ``feature_values`` in the expected order and count the values that defaulted to 0.

    Missing features and dropped columns are logged.
    """
    numeric_names = numeric_columns(df, without=[key])
    missing = [name for name in expected if name not in numeric_names]
    dropped = [
        name
        for name in df.columns
        if name != key and (name not in expected or name not in numeric_names)
    ]
    if missing or dropped:
        log.warning(
            "Absent features set to 0: %s. Columns dropped: %s.", missing, dropped
        )
    values = F.array(
        *[name if name in numeric_names else F.lit(None) for name in expected]
    ).cast("array<double>")
    return nullify_non_finite(df).select(
        key,
        F.transform(values, lambda value: F.zeroifnull(value)).alias("feature_values"),
        (len(expected) - F.size(F.array_compact(values))).alias("n_defaulted"),
    )


def _build_feature_expressions(
    profiles: DataFrame, formulas: Mapping[str, tuple], places: int | None = None
) -> dict[str, Column]:
    """Build a column expression for each formula whose input columns are all present."""
    available_columns = set(profiles.columns)
    feature_exprs = {
        name: function(*[F.expr(f"double({column})") for column in inputs])
        for name, (function, *inputs) in formulas.items()
        if available_columns.issuperset(inputs)
    }
    return (
        feature_exprs
        if places is None
        else {
            name: round_half_even(value, places)
            for name, value in feature_exprs.items()
        }
    )


def _language_count(profiles: DataFrame) -> dict[str, Column]:
    needs_count = (
        "languages_used" in profiles.columns
        and "language_count" not in profiles.columns
    )
    return {"language_count": language_count("languages_used")} if needs_count else {}


def _encode_language(
    profiles: DataFrame, language_codes: LanguageCodes | None
) -> DataFrame:
    if LANGUAGE_CODE in profiles.columns or "primary_language" not in profiles.columns:
        return profiles
    return (language_codes or LanguageCodes.fit(profiles)).transform(profiles)
