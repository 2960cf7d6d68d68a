WITH signals AS (
    SELECT * EXCLUDE (developer_id, primary_language, languages_used, profile_type, assessed_score, developer_tier)
    FROM {{finite_profiles}}
)
SELECT row_id,
       round_even((COLUMNS(* EXCLUDE (row_id)) - avg(COLUMNS(* EXCLUDE (row_id))) OVER ())
                  / (stddev_samp(COLUMNS(* EXCLUDE (row_id))) OVER () + 1e-9) * 1000, 0) / 1000 AS "z_\0"
FROM signals
