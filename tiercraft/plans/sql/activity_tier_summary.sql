WITH profiles AS (SELECT account_id AS row_id, * FROM {{profiles_from_activity}})
SELECT tier, tier_name, count(row_id) AS n_developers, avg(score) AS mean_score,
       avg(execution_dim) AS mean_execution_quality
FROM {{tier_names}} LEFT JOIN {{rule_dimensions}} USING (tier)
GROUP BY tier, tier_name
