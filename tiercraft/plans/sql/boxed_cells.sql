-- Box-plot figures per column and group of the enclosing statement's "charted" values.
WITH grouped AS (
    SELECT column_name, v,
           unnest(['All', CASE tier WHEN 0 THEN 'Beginner' WHEN 1 THEN 'Intermediate' WHEN 2 THEN 'Expert' END])
               AS group_name
    FROM charted
), quartered AS (
    SELECT *, quantile_cont(v, 0.25) OVER own AS q1, quantile_cont(v, 0.5) OVER own AS median_value,
           quantile_cont(v, 0.75) OVER own AS q3
    FROM grouped WHERE v IS NOT NULL AND group_name IS NOT NULL
    WINDOW own AS (PARTITION BY column_name, group_name)
), whiskered AS (
    SELECT *, least(min(v) FILTER (v >= q1 - 1.5 * (q3 - q1)) OVER box, q1) AS whisker_low,
           greatest(max(v) FILTER (v <= q3 + 1.5 * (q3 - q1)) OVER box, q3) AS whisker_high
    FROM quartered
    WINDOW box AS (PARTITION BY column_name, group_name)
)
SELECT column_name, group_name, count(*) AS n_values, whisker_low, q1, median_value, q3, whisker_high,
       count(*) FILTER (v < whisker_low OR v > whisker_high) AS n_outliers
FROM whiskered GROUP BY ALL
