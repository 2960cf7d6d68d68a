-- The 28 model inputs among the columns of the enclosing statement's "featured".
SELECT row_id, coalesce(COLUMNS([
    'log_total_commits', 'log_stars_received', 'log_pull_requests_merged', 'log_issues_closed',
    'log_total_repos', 'commit_velocity', 'recency_score', 'repos_per_year', 'pr_merge_rate',
    'language_entropy', 'language_count', 'framework_count', 'primary_language_encoded',
    'has_readme_pct', 'has_tests_pct', 'has_ci_pct', 'execution_quality', 'commit_message_avg_len',
    'fork_to_original_ratio', 'languages_per_repo_avg', 'impact_weight', 'profile_completeness',
    'avg_repo_description_len', 'commit_trend_slope', 'activity_decay_lambda', 'years_active',
    'growth_momentum', 'consistency_index'])::DOUBLE, 0)
FROM featured
