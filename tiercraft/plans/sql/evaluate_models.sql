WITH predictions AS {{labelled_calls}}
SELECT *, row_number() OVER (ORDER BY f1_macro DESC, model_name)::INT AS model_rank,
       f1_macro - max(f1_macro) FILTER (model_name = 'logistic') OVER () AS f1_lift
FROM {{macro_metrics}}
