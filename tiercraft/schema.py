"""Input table schemas and the column groups used by the jobs."""

from collections.abc import Iterable, Mapping

ROW_ID = "row_id"
DEVELOPER_ID = "developer_id"
LABEL = "developer_tier"
RATING = "assessed_score"
COHORT = "profile_type"

TIERS = (0, 1, 2)
TIER_NAMES = ("Beginner", "Intermediate", "Expert")
PROBABILITIES = ("p0", "p1", "p2")
SEED = 42

PROFILE_TYPES = {
    "developer_id": "string",
    "total_commits": "bigint",
    "commits_last_90d": "bigint",
    "stars_received": "bigint",
    "pull_requests_merged": "bigint",
    "issues_closed": "bigint",
    "total_repos": "bigint",
    "language_entropy": "double",
    "framework_count": "int",
    "primary_language": "string",
    "languages_used": "string",
    "has_readme_pct": "double",
    "has_tests_pct": "double",
    "has_ci_pct": "double",
    "commit_message_avg_len": "double",
    "fork_to_original_ratio": "double",
    "languages_per_repo_avg": "double",
    "avg_repo_description_len": "double",
    "has_bio": "int",
    "has_company": "int",
    "has_location": "int",
    "has_blog": "int",
    "commit_trend_slope": "double",
    "activity_decay_lambda": "double",
    "account_age_days": "int",
    "years_active": "double",
    "consistency_score": "double",
    "assessed_score": "double",
    "developer_tier": "int",
    "profile_type": "string",
}
PROFILE_COLUMNS = tuple(PROFILE_TYPES)
NUMERIC_COLUMNS = tuple(
    name for name, dtype in PROFILE_TYPES.items() if dtype != "string"
)
# Exclude both the label and the rating, which would cause target leakage.
SIGNAL_COLUMNS = tuple(name for name in NUMERIC_COLUMNS if name not in (LABEL, RATING))
REQUIRED_COLUMNS = (
    "developer_id",
    "total_commits",
    "language_entropy",
    "has_readme_pct",
    "developer_tier",
)
ACTIVITY_COUNTS = (
    "total_commits",
    "stars_received",
    "pull_requests_merged",
    "issues_closed",
)
PROFILE_FLAGS = ("has_bio", "has_company", "has_location", "has_blog")

TABLE_TYPES = {
    "dev_profiles": {"row_id": "bigint", **PROFILE_TYPES},
    "profile_files": {
        "file_id": "bigint",
        "file_name": "string",
        "sent_at": "timestamp_ntz",
        "csv_text": "string",
    },
    "external_users": {
        "row_id": "bigint",
        "login": "string",
        "account_age_days": "int",
        "total_commit_count_estimate": "bigint",
        "active_days_last_90": "bigint",
        "public_repos": "bigint",
        "pr_review_events": "bigint",
        "issue_comment_events": "bigint",
        "total_stars_received": "bigint",
        "languages_list": "string",
        "has_readme_ratio": "double",
        "forked_repos": "bigint",
        "original_repos": "bigint",
        "account_age_years": "double",
        "has_bio": "boolean",
        "has_company": "boolean",
        "has_location": "boolean",
        "has_blog": "boolean",
        "bio_length": "int",
        "avg_repo_size_kb": "double",
    },
    "model_outputs": {
        "row_id": "bigint",
        "model_name": "string",
        "p0": "double",
        "p1": "double",
        "p2": "double",
    },
    "model_history": {
        "entry_id": "bigint",
        "phase_no": "int",
        "model_name": "string",
        "f1_macro": "double",
        "precision_macro": "double",
        "recall_macro": "double",
        "accuracy": "double",
        "cv_f1": "double",
        "best_params": "string",
    },
    "signal_catalog": {
        "signal_id": "bigint",
        "signal_name": "string",
        "dimension_name": "string",
        "is_engineered": "boolean",
    },
    "dev_accounts": {
        "account_id": "bigint",
        "login": "string",
        "created_at": "timestamp_ntz",
        "bio_text": "string",
        "company_name": "string",
        "location_text": "string",
        "blog_url": "string",
    },
    "dev_repos": {
        "repo_id": "bigint",
        "owner_id": "bigint",
        "repo_name": "string",
        "created_at": "timestamp_ntz",
        "is_fork": "boolean",
        "stars": "bigint",
        "repo_description": "string",
        "language_names": "array<string>",
        "framework_names": "array<string>",
        "has_readme": "boolean",
        "has_tests": "boolean",
        "has_ci": "boolean",
    },
    "dev_activity": {
        "event_id": "bigint",
        "account_id": "bigint",
        "repo_id": "bigint",
        "event_kind": "string",
        "occurred_at": "timestamp_ntz",
        "recorded_at": "timestamp_ntz",
        "commit_message": "string",
    },
    "account_labels": {"account_id": "bigint", LABEL: "int"},
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, source: str, missing: Iterable[str]):
        self.missing = list(missing)
        super().__init__(f"{source} lacks required columns: {', '.join(self.missing)}")


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``MissingColumnsError`` listing any required columns missing from ``source``."""
    columns = set(columns)
    missing = [name for name in required if name not in columns]
    if missing:
        raise MissingColumnsError(source, missing)


def to_ddl(types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to type names."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in types.items())
