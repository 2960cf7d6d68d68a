WITH profiles AS {{coded_profiles}}
SELECT row_id, COLUMNS('^log_'), commit_velocity, recency_score, repos_per_year, pr_merge_rate, execution_quality,
       impact_weight, growth_momentum, consistency_index, language_count, profile_completeness,
       primary_language_encoded
FROM {{rounded_features}}
