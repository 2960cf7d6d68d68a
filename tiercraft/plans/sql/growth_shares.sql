SELECT developer_tier, count(*) AS n_rows, avg(activity_decay_lambda) AS mean_lambda,
       100 * count(*) FILTER (activity_decay_lambda < 0) / count(*) AS percent_growing,
       100 * count(*) FILTER (abs(activity_decay_lambda) < 0.02) / count(*) AS percent_stable
FROM {{finite_profiles}} WHERE developer_tier IN (0, 1, 2)
GROUP BY developer_tier
