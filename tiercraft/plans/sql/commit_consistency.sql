WITH weeks AS (
    SELECT account_id, ceil((DATE '2026-01-01' - occurred_at::DATE) / 7) AS weeks_ago, count(DISTINCT event_id) AS n
    FROM dev_activity WHERE event_kind = 'commit' AND weeks_ago BETWEEN 1 AND 52
    GROUP BY ALL
)
SELECT account_id, coalesce(sum(n), 0)::BIGINT AS n_commits, count(n)::INT AS active_weeks,
       greatest(least(ceil((DATE '2026-01-01' - created_at::DATE) / 7), 52), max(weeks_ago), 0)::INT AS observed_weeks,
       coalesce(pow(sum(n), 2) / (observed_weeks * sum(n * n)), 0) AS consistency_score
FROM dev_accounts LEFT JOIN weeks USING (account_id)
GROUP BY account_id, created_at
