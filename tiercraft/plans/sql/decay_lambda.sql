SELECT account_id, list_sum(monthly_commits[1:6])::BIGINT AS old_commits,
       list_sum(monthly_commits[7:12])::BIGINT AS recent_commits,
       -ln((recent_commits + 1) / (old_commits + 1)) / 6 AS activity_decay_lambda
FROM {{trend_slope}}
