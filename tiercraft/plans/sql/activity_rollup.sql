WITH events AS (
    SELECT DISTINCT *, event_kind = 'commit' AS is_commit, occurred_at >= TIMESTAMP '2025-10-03' AS is_recent
    FROM dev_activity WHERE occurred_at < TIMESTAMP '2026-01-01'
)
SELECT account_id, count(*) FILTER (is_commit) AS total_commits,
       count(*) FILTER (is_commit AND is_recent) AS commits_last_90d,
       count(*) FILTER (event_kind = 'pr_merged') AS pull_requests_merged,
       count(*) FILTER (event_kind = 'issue_closed') AS issues_closed,
       count(DISTINCT occurred_at::DATE) FILTER (is_recent) AS active_days_last_90,
       count(DISTINCT repo_id) AS repos_touched,
       coalesce(avg(length(commit_message)) FILTER (is_commit), 0) AS commit_message_avg_len
FROM dev_accounts LEFT JOIN events USING (account_id)
GROUP BY account_id
