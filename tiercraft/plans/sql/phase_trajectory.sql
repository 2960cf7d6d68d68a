SELECT phase_no, first(model_name ORDER BY f1_macro DESC, model_name) AS best_model, max(f1_macro) AS best_f1,
       best_f1 - lag(best_f1) OVER (ORDER BY phase_no) AS change_from_previous,
       best_f1 - first(best_f1) OVER (ORDER BY phase_no) AS change_from_first
FROM model_history WHERE phase_no IS NOT NULL AND isfinite(f1_macro)
GROUP BY phase_no
