SELECT entry_id, model_name, f1_macro, accuracy,
       row_number() OVER (ORDER BY f1_macro DESC NULLS LAST, model_name, entry_id)::INT AS model_rank,
       model_rank = 1 AND f1_macro IS NOT NULL AS is_winner, max(f1_macro) OVER () - f1_macro AS gap_to_best
FROM {{finite_history}}
