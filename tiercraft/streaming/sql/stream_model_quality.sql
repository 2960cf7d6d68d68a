WITH logged AS (SELECT model_name, count(DISTINCT row_id) AS n_calls FROM model_outputs GROUP BY model_name),
answered AS (SELECT model_name, count(*) AS n_answered FROM {{successful_calls}} GROUP BY model_name)
SELECT model_name, n_calls - coalesce(n_answered, 0) AS n_failed,
       coalesce(n_answered, 0) - coalesce(n_rows, 0) AS n_unlabelled, coalesce(n_rows, 0) AS n_rows,
       f1_macro, accuracy
FROM logged LEFT JOIN answered USING (model_name) LEFT JOIN {{evaluate_models}} USING (model_name)
