-- The percentile dimensions within the enclosing statement's "batch" of extended features.
WITH members AS (
    SELECT dimension, unnest(features) AS feature FROM (VALUES
        ('work', ['log_total_commits', 'commit_velocity', 'log_pull_requests_merged', 'recency_score']),
        ('skill', ['language_entropy', 'language_count', 'framework_count', 'tech_diversity']),
        ('execution', ['execution_quality', 'has_tests_pct', 'consistency_score', 'quality_volume_ratio']),
        ('thinking', ['impact_weight', 'profile_completeness', 'collab_index']),
        ('growth', ['growth_momentum', 'consistency_index', 'recent_activity_ratio'])
    ) AS dimensions (dimension, features)
), cells AS (
    SELECT row_id, feature, round_even(v * 1e9, 0) AS v
    FROM batch UNPIVOT (v FOR feature IN (COLUMNS(* EXCLUDE (row_id, developer_tier))))
), ranks AS (
    SELECT row_id, dimension,
           (rank() OVER (PARTITION BY feature ORDER BY v) - 1 + (count(*) OVER (PARTITION BY feature, v) + 1) / 2)
               / count(*) OVER (PARTITION BY feature) AS share
    FROM cells JOIN members USING (feature)
)
SELECT row_id, avg(share) FILTER (dimension = 'work') AS work_dim,
       avg(share) FILTER (dimension = 'skill') AS skill_dim,
       avg(share) FILTER (dimension = 'execution') AS execution_dim,
       avg(share) FILTER (dimension = 'thinking') AS thinking_dim,
       avg(share) FILTER (dimension = 'growth') AS growth_dim,
       0.3 * work_dim + 0.25 * skill_dim + 0.2 * execution_dim + 0.15 * thinking_dim + 0.1 * growth_dim AS raw_score
FROM ranks GROUP BY row_id
