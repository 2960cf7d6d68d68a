WITH charted AS (
    SELECT column_name, developer_tier AS tier, v FROM {{build_feature_set}}
    UNPIVOT (v FOR column_name IN (execution_quality, impact_weight))
)
SELECT * FROM {{boxed_cells}}
