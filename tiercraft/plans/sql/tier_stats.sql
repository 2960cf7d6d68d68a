SELECT column_name, tier AS developer_tier, count(v) AS n_values, avg(v) AS mean_value,
       stddev_samp(v) AS std_sample, stddev_pop(v) AS std_population, median(v) AS median_value
FROM {{numeric_cells}}
WHERE tier IN (0, 1, 2) AND column_name IN ('language_entropy', 'has_readme_pct', 'has_tests_pct', 'has_ci_pct')
GROUP BY column_name, tier
