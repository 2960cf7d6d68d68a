SELECT account_id, count(repo_id) AS total_repos, coalesce(sum(stars), 0)::BIGINT AS stars_received,
       count(*) FILTER (has_readme) / count(*) AS has_readme_pct,
       count(*) FILTER (has_tests) / count(*) AS has_tests_pct,
       count(*) FILTER (has_ci) / count(*) AS has_ci_pct,
       count(*) FILTER (is_fork) / count(*) AS fork_to_original_ratio,
       avg(coalesce(length(repo_description), 0)) AS avg_repo_description_len,
       len(list_distinct(flatten(list(framework_names))))::INT AS framework_count
FROM dev_accounts LEFT JOIN dev_repos ON owner_id = account_id
GROUP BY account_id
