-- The earliest row of each developer among the rows that are not inactive.
SELECT * FROM {{finite_profiles}}
WHERE (total_commits = 0 AND stars_received = 0 AND total_repos <= 1) IS NOT TRUE
QUALIFY row_id = min(row_id) OVER (PARTITION BY developer_id)
