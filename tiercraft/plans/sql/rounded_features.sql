-- As unrounded_features, with the eight ratios at four decimals.
SELECT * EXCLUDE (commit_velocity, recency_score, repos_per_year, pr_merge_rate,
                  execution_quality, impact_weight, growth_momentum, consistency_index),
       round_even(COLUMNS(['commit_velocity', 'recency_score', 'repos_per_year', 'pr_merge_rate',
                           'execution_quality', 'impact_weight', 'growth_momentum', 'consistency_index'])
                  * 10000, 0) / 10000
FROM {{unrounded_features}}
