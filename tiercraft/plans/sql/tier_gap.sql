SELECT column_name, avg(v) FILTER (tier = 0) AS beginner_mean, avg(v) FILTER (tier = 2) AS expert_mean,
       expert_mean / if(beginner_mean < lowest, lowest, beginner_mean) AS gap_ratio
FROM (VALUES ('has_tests_pct', 1e-3), ('language_entropy', 1e-2)) AS floors (column_name, lowest)
LEFT JOIN {{numeric_cells}} USING (column_name)
GROUP BY column_name, lowest
