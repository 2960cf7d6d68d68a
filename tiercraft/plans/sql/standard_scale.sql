WITH both_sources AS (
    SELECT 'train' AS source_name, * EXCLUDE (developer_tier) FROM {{build_feature_set}}
    UNION ALL BY NAME
    SELECT 'external' AS source_name, * FROM {{external_feature_matrix}}
)
SELECT source_name, row_id,
       (COLUMNS(* EXCLUDE (source_name, row_id))
           - avg(COLUMNS(* EXCLUDE (source_name, row_id))) FILTER (source_name = 'train') OVER ())
       / coalesce(nullif(
           stddev_pop(COLUMNS(* EXCLUDE (source_name, row_id))) FILTER (source_name = 'train') OVER (), 0), 1)
FROM both_sources
QUALIFY count(*) FILTER (source_name = 'train') OVER () > 0
