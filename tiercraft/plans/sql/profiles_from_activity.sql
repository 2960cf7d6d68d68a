SELECT account_id, login AS developer_id, total_commits, commits_last_90d, stars_received, pull_requests_merged,
       issues_closed, total_repos, language_entropy, framework_count, primary_language, languages_used,
       has_readme_pct, has_tests_pct, has_ci_pct, commit_message_avg_len, fork_to_original_ratio,
       languages_per_repo_avg, avg_repo_description_len,
       if(replace(bio_text, ' ', '') <> '', 1, 0) AS has_bio,
       if(replace(company_name, ' ', '') <> '', 1, 0) AS has_company,
       if(replace(location_text, ' ', '') <> '', 1, 0) AS has_location,
       if(replace(blog_url, ' ', '') <> '', 1, 0) AS has_blog,
       commit_trend_slope, activity_decay_lambda,
       greatest(DATE '2026-01-01' - created_at::DATE, 0)::INT AS account_age_days,
       account_age_days / 365 AS years_active
FROM dev_accounts
JOIN {{activity_rollup}} USING (account_id)
JOIN {{repo_rollup}} USING (account_id)
JOIN {{language_rollup}} USING (account_id)
JOIN {{trend_slope}} USING (account_id)
JOIN {{decay_lambda}} USING (account_id)
