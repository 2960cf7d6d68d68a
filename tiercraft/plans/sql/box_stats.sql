WITH charted AS (
    SELECT * FROM {{numeric_cells}}
    WHERE column_name IN ('total_commits', 'stars_received', 'pull_requests_merged', 'issues_closed',
                          'language_entropy')
)
SELECT * FROM {{boxed_cells}}
