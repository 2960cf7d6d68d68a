-- The rule dimensions and score of the enclosing statement's "profiles", and the tier by score alone.
WITH signals AS (
    SELECT row_id, len(list_distinct(string_split(coalesce(languages_used, ''), ','))) AS language_count,
           greatest(COLUMNS(['total_commits', 'commits_last_90d', 'stars_received', 'pull_requests_merged',
                             'issues_closed', 'framework_count', 'has_bio', 'has_company', 'has_location',
                             'has_blog']), 0)::DOUBLE,
           coalesce(COLUMNS(['language_entropy', 'has_tests_pct', 'has_readme_pct', 'has_ci_pct',
                             'languages_per_repo_avg', 'commit_trend_slope', 'activity_decay_lambda']), 0)
    FROM profiles
)
SELECT row_id,
       least(0.3 * ln(1 + total_commits) / 10 + 0.2 * ln(1 + stars_received) / 8
             + 0.2 * ln(1 + pull_requests_merged) / 7 + 0.15 * ln(1 + issues_closed) / 7
             + 0.15 * (commits_last_90d / (total_commits + 1)), 1) AS work_dim,
       least(greatest(language_entropy / 3 * 0.5 + language_count / 15 * 0.3 + framework_count / 10 * 0.2, 0), 1)
           AS skill_dim,
       0.4 * has_tests_pct + 0.3 * has_readme_pct + 0.3 * has_ci_pct AS execution_dim,
       least(greatest(languages_per_repo_avg / 4 * 0.4
                      + 0.15 * (has_bio + has_company + has_location + has_blog), 0), 1) AS thinking_dim,
       least(greatest(0.5 + commit_trend_slope / 10 - activity_decay_lambda / 2, 0), 1) AS growth_dim,
       round_even(least(greatest(0.3 * work_dim + 0.25 * skill_dim + 0.2 * execution_dim + 0.15 * thinking_dim
                                 + 0.1 * growth_dim, 0), 1) * 10000, 0) / 10000 AS score,
       (score >= 0.33)::INT + (score >= 0.6)::INT AS tier
FROM signals
