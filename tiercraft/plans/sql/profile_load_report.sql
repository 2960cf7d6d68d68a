SELECT n_rows, n_columns, null_cells, repeated_ids, n_beginner, n_intermediate, n_expert,
       100e0 * n_beginner / nullif(n_rows, 0) AS percent_beginner,
       100e0 * n_intermediate / nullif(n_rows, 0) AS percent_intermediate,
       100e0 * n_expert / nullif(n_rows, 0) AS percent_expert
FROM {{dataset_overview}}, (
    SELECT count(*) FILTER (developer_tier = 0) AS n_beginner, count(*) FILTER (developer_tier = 1) AS n_intermediate,
           count(*) FILTER (developer_tier = 2) AS n_expert
    FROM dev_profiles
)
