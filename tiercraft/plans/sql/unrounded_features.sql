-- The columns of the enclosing statement's "profiles", and the features derived from them.
SELECT *,
       ln(if(total_commits > -1, 1 + total_commits::DOUBLE, NULL)) AS log_total_commits,
       ln(if(stars_received > -1, 1 + stars_received::DOUBLE, NULL)) AS log_stars_received,
       ln(if(pull_requests_merged > -1, 1 + pull_requests_merged::DOUBLE, NULL)) AS log_pull_requests_merged,
       ln(if(issues_closed > -1, 1 + issues_closed::DOUBLE, NULL)) AS log_issues_closed,
       ln(if(total_repos > -1, 1 + total_repos::DOUBLE, NULL)) AS log_total_repos,
       total_commits / nullif(years_active * 52 + 1, 0) AS commit_velocity,
       commits_last_90d / nullif(total_commits::DOUBLE + 1, 0) AS recency_score,
       total_repos / nullif(years_active + 1, 0) AS repos_per_year,
       pull_requests_merged / nullif(pull_requests_merged::DOUBLE + issues_closed + 1, 0) AS pr_merge_rate,
       0.4 * has_tests_pct + 0.3 * has_readme_pct + 0.3 * has_ci_pct AS execution_quality,
       log_stars_received * log_total_repos AS impact_weight,
       commit_trend_slope / nullif(years_active + 1, 0) AS growth_momentum,
       1 / (1 + abs(activity_decay_lambda)) AS consistency_index,
       len(list_distinct(string_split(coalesce(languages_used, ''), ',')))::INT AS language_count,
       list_sum([0, has_bio, has_company, has_location, has_blog])::INT AS profile_completeness
FROM profiles
