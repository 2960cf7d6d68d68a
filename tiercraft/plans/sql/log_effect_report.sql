WITH cells AS (
    SELECT column_name, x, ln(if(x > -1, 1 + x, NULL)) AS y
    FROM {{clean_profiles}} UNPIVOT (
        x FOR column_name IN (total_commits, stars_received, pull_requests_merged, issues_closed, total_repos))
)
SELECT column_name,
       CASE WHEN count(x) >= 3 THEN if(min(x) = max(x), 0, skewness(x)) END AS skew_before,
       CASE WHEN count(y) >= 3 THEN if(min(y) = max(y), 0, skewness(y)) END AS skew_after,
       count(*) FILTER (x <= -1) AS n_invalid,
       CASE WHEN abs(skew_after) < 1 THEN 'fixed' WHEN abs(skew_after) >= 1 THEN 'improved' END AS verdict
FROM cells GROUP BY column_name
