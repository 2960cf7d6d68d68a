-- The experiment history with NaN and the infinities as null.
SELECT entry_id, phase_no, model_name,
       if(isfinite(COLUMNS('_macro$|accuracy|cv_f1')), COLUMNS('_macro$|accuracy|cv_f1'), NULL), best_params
FROM model_history
