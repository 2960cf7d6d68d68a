WITH charted AS (
    SELECT column_name, developer_tier AS tier, v, 40 AS n_bins FROM {{build_feature_set}}
    UNPIVOT (v FOR column_name IN (commit_velocity, recency_score, growth_momentum, consistency_index))
)
SELECT * FROM {{binned_cells}}
