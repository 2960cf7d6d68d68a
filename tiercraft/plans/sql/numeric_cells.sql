-- One row per profile and numeric column.
SELECT row_id, tier, column_name, v
FROM (
    SELECT row_id, developer_tier AS tier,
           COLUMNS(* EXCLUDE (row_id, developer_id, primary_language, languages_used, profile_type))::DOUBLE
    FROM {{finite_profiles}}
) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (row_id, tier))))
