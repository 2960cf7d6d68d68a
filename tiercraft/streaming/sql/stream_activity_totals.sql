SELECT account_id, count(*) AS n_events, count(*) FILTER (event_kind = 'commit') AS total_commits,
       count(*) FILTER (event_kind = 'pr_merged') AS pull_requests_merged,
       count(*) FILTER (event_kind = 'issue_closed') AS issues_closed, max(recorded_at) AS last_recorded_at
FROM (SELECT DISTINCT * FROM dev_activity) WHERE account_id IS NOT NULL
GROUP BY account_id
