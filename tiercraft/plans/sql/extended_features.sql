WITH profiles AS {{coded_profiles}},
featured AS (
    SELECT * REPLACE (has_bio::DOUBLE + has_company + has_location + has_blog AS profile_completeness)
    FROM {{unrounded_features}}
), composites AS (
    SELECT row_id, developer_tier, coalesce(consistency_score, 0) AS consistency_score,
           least(greatest(language_entropy * framework_count / nullif(framework_count::DOUBLE + 3, 0), 0), 3)
               AS tech_diversity,
           least(greatest(execution_quality / nullif(log_total_commits / 10 + 0.01, 0), 0), 5)
               AS quality_volume_ratio,
           1 + pull_requests_merged::DOUBLE + issues_closed AS shared,
           2 + total_repos::DOUBLE AS owned,
           least(greatest(ln(if(shared > 0, shared, NULL)) / nullif(ln(if(owned > 0, owned, NULL)), 0), 0), 5)
               AS collab_index,
           if(4 * years_active < 1, 1, 4 * years_active) AS quarters,
           least(greatest(commits_last_90d / nullif(total_commits / quarters + 1, 0), 0), 10)
               AS recent_activity_ratio
    FROM featured
)
SELECT base.*, consistency_score,
       round_even(COLUMNS(['tech_diversity', 'quality_volume_ratio', 'collab_index', 'recent_activity_ratio'])
                  * 10000, 0) / 10000,
       developer_tier
FROM {{base_features}} AS base JOIN composites USING (row_id)
