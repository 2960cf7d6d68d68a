WITH commits AS (
    SELECT DISTINCT event_id, account_id, month(occurred_at) - 1 AS m
    FROM dev_activity WHERE event_kind = 'commit' AND year(occurred_at) = 2025
), months AS (
    SELECT account_id, m, count(event_id) AS n
    FROM (SELECT account_id, unnest(range(12)) AS m FROM dev_accounts) LEFT JOIN commits USING (account_id, m)
    GROUP BY account_id, m
)
SELECT account_id, list(n ORDER BY m) AS monthly_commits, sum((m - 5.5e0) * n) / 143 AS commit_trend_slope
FROM months GROUP BY account_id
