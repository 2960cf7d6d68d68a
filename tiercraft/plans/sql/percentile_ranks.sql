WITH ranks AS (
    SELECT row_id, 'rank_' || column_name AS name,
           if(v IS NULL, NULL, rank() OVER (PARTITION BY column_name ORDER BY v NULLS LAST) - 1
                               + (count(*) OVER (PARTITION BY column_name, v) + 1) / 2)
               / count(v) OVER (PARTITION BY column_name) AS share
    FROM {{numeric_cells}}
)
SELECT * FROM ranks PIVOT (max(share) FOR name IN (
    'rank_total_commits', 'rank_pull_requests_merged', 'rank_language_entropy', 'rank_framework_count',
    'rank_has_tests_pct', 'rank_consistency_score'))
