-- One row per cleaned profile and engineered feature.
SELECT row_id, feature, v FROM {{build_feature_set}} UNPIVOT (v FOR feature IN (
    COLUMNS('^log_'), commit_velocity, recency_score, repos_per_year, pr_merge_rate, execution_quality,
    impact_weight, growth_momentum, consistency_index, language_count, profile_completeness,
    primary_language_encoded))
