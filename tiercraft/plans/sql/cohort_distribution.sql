SELECT profile_type, count(*) AS n_rows, 100 * count(*) / sum(count(*)) OVER () AS percent_rows,
       count(*) FILTER (developer_tier = 0) AS n_beginner, count(*) FILTER (developer_tier = 1) AS n_intermediate,
       count(*) FILTER (developer_tier = 2) AS n_expert,
       n_rows - n_beginner - n_intermediate - n_expert AS n_unlabelled
FROM dev_profiles GROUP BY profile_type
