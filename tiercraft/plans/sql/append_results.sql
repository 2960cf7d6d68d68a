SELECT *, false AS is_new FROM {{finite_history}}
UNION ALL BY NAME
SELECT model_name, f1_macro, precision_macro, recall_macro, accuracy, true AS is_new FROM {{evaluate_models}}
