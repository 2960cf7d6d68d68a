SELECT column_name, count(v) AS n_values, avg(v) AS mean_value, stddev_samp(v) AS std_sample, min(v) AS min_value,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median_value, quantile_cont(v, 0.75) AS q3,
       max(v) AS max_value
FROM {{numeric_cells}}
GROUP BY column_name
