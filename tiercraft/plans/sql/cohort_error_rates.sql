SELECT model_name, profile_type, count(*) AS n_rows, count(*) FILTER (predicted < actual) AS n_under,
       count(*) FILTER (predicted > actual) AS n_over, (n_under + n_over) / n_rows AS error_rate
FROM {{labelled_calls}}
GROUP BY model_name, profile_type
