WITH dates AS (
    SELECT day::DATE AS as_of_date, lag(day) OVER (ORDER BY day) AS previous
    FROM generate_series(DATE '2025-10-01', DATE '2026-01-01', INTERVAL 1 MONTH) AS months(day)
), known AS (
    SELECT *, previous IS NULL OR recorded_at >= previous AS is_new, occurred_at < as_of_date AS is_past,
           is_past AND event_kind = 'commit' AS is_commit, is_past AND occurred_at >= as_of_date - 90 AS is_recent,
           12 - date_diff('month', occurred_at::DATE, as_of_date) AS m
    FROM (SELECT DISTINCT * FROM dev_activity) JOIN dates ON recorded_at < as_of_date
)
SELECT account_id, as_of_date, count(*) FILTER (is_new) AS n_received,
       count(*) FILTER (is_new AND occurred_at < previous) AS n_late,
       count(*) FILTER (is_commit) AS total_commits,
       count(*) FILTER (is_commit AND is_recent) AS commits_last_90d,
       count(*) FILTER (is_past AND event_kind = 'pr_merged') AS pull_requests_merged,
       count(*) FILTER (is_past AND event_kind = 'issue_closed') AS issues_closed,
       count(DISTINCT occurred_at::DATE) FILTER (is_recent) AS active_days_last_90,
       count(DISTINCT repo_id) FILTER (is_past) AS repos_touched,
       coalesce(avg(length(commit_message)) FILTER (is_commit), 0) AS commit_message_avg_len,
       coalesce(sum(m - 5.5e0) FILTER (is_commit AND m >= 0), 0) / 143 AS commit_trend_slope,
       -ln((count(*) FILTER (is_commit AND m >= 6) + 1) / (count(*) FILTER (is_commit AND m BETWEEN 0 AND 5) + 1)) / 6
           AS activity_decay_lambda
FROM (SELECT account_id, as_of_date FROM dev_accounts, dates) LEFT JOIN known USING (account_id, as_of_date)
GROUP BY account_id, as_of_date
