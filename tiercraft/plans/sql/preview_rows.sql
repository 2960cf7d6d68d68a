SELECT * FROM dev_profiles ORDER BY row_id LIMIT 3
