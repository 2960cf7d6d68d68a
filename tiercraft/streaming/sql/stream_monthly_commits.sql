SELECT account_id, date_trunc('month', occurred_at)::DATE AS month_start, count(DISTINCT event_id) AS n_commits
FROM dev_activity WHERE event_kind = 'commit' AND account_id IS NOT NULL AND occurred_at IS NOT NULL
GROUP BY ALL
