WITH profiles AS {{coded_profiles}},
filled AS (
    SELECT * FROM (SELECT count(COLUMNS(* EXCLUDE (row_id))) FROM {{rounded_features}})
    UNPIVOT (n_filled FOR signal_name IN (COLUMNS(*)))
)
SELECT signal_catalog.*, n_filled IS NOT NULL AS is_present, n_filled,
       count(*) OVER (PARTITION BY dimension_name) AS dimension_expected,
       count(n_filled) OVER (PARTITION BY dimension_name) AS dimension_present
FROM signal_catalog LEFT JOIN filled USING (signal_name)
