WITH expected AS (
    SELECT coalesce(list(signal_name ORDER BY signal_id), []) AS names FROM signal_catalog WHERE NOT is_engineered
), signals AS (
    SELECT row_id, map(list(column_name), list(v)) AS by_name, (SELECT names FROM expected) AS names
    FROM {{numeric_cells}} GROUP BY row_id
)
SELECT row_id, [coalesce(by_name[name], 0) FOR name IN names] AS feature_values,
       len([name FOR name IN names IF by_name[name] IS NULL])::INT AS n_defaulted
FROM signals
