WITH tokens AS (
    SELECT row_id, unnest(string_split(coalesce(languages_list, ''), ',')) AS token FROM external_users
), shares AS (
    SELECT row_id, count(*) / sum(count(*)) OVER (PARTITION BY row_id) AS p FROM tokens GROUP BY row_id, token
), entropies AS (
    SELECT row_id, round(sum(-p * log2(p + 1e-9)), 4) AS language_entropy FROM shares GROUP BY row_id
)
SELECT row_id, login AS developer_id, total_commit_count_estimate AS total_commits,
       active_days_last_90 AS commits_last_90d, total_stars_received AS stars_received,
       pr_review_events AS pull_requests_merged, issue_comment_events AS issues_closed,
       public_repos AS total_repos, language_entropy, 0 AS framework_count,
       if(languages_list <> '', split_part(languages_list, ',', 1), 'Unknown') AS primary_language,
       coalesce(languages_list, '') AS languages_used,
       if(isfinite(has_readme_ratio), has_readme_ratio, NULL) AS has_readme_pct,
       0e0 AS has_tests_pct, 0e0 AS has_ci_pct, 0e0 AS commit_message_avg_len,
       if(forked_repos::DOUBLE + original_repos > 0, forked_repos / (forked_repos::DOUBLE + original_repos), 0)
           AS fork_to_original_ratio,
       0e0 AS languages_per_repo_avg, 0e0 AS avg_repo_description_len,
       COLUMNS(['has_bio', 'has_company', 'has_location', 'has_blog'])::INT,
       0e0 AS commit_trend_slope, 0e0 AS activity_decay_lambda, account_age_days,
       if(isfinite(account_age_years), account_age_years, NULL) AS years_active, bio_length,
       if(isfinite(avg_repo_size_kb), avg_repo_size_kb, NULL) AS avg_repo_size_kb
FROM external_users JOIN entropies USING (row_id)
