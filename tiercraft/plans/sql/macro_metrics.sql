-- Per model, the rounded macro metrics of the enclosing statement's "predictions".
SELECT model_name, sum(n_support)::BIGINT AS n_rows, round_even(avg(f1_value) * 10000, 0) / 10000 AS f1_macro,
       round_even(avg(precision_value) * 10000, 0) / 10000 AS precision_macro,
       round_even(avg(recall_value) * 10000, 0) / 10000 AS recall_macro,
       round_even(sum(n_right) / sum(n_support) * 10000, 0) / 10000 AS accuracy
FROM {{tier_metrics}} WHERE n_support + n_predicted > 0
GROUP BY model_name
