SELECT feature AS column_name, avg(v) AS mean_value, stddev_samp(v) AS std_sample,
       CASE WHEN count(*) >= 3 THEN if(min(v) = max(v), 0, skewness(v)) END AS skew_value
FROM {{engineered_cells}}
GROUP BY feature
