WITH quadrants AS (
    SELECT tier, unnest([false, false, true, true]) AS is_growing, unnest([false, true, false, true]) AS is_rising
    FROM {{tier_names}}
)
SELECT tier AS developer_tier, is_growing, is_rising, count(row_id) AS n_rows,
       count(row_id) / nullif(sum(count(row_id)) OVER (PARTITION BY tier), 0) AS tier_share
FROM quadrants LEFT JOIN {{finite_profiles}}
  ON developer_tier = tier AND is_growing = (activity_decay_lambda < 0) AND is_rising = (commit_trend_slope > 0)
GROUP BY tier, is_growing, is_rising
