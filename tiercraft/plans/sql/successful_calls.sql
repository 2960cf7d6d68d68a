-- The distinct logged calls with three finite probabilities, and the tier that each predicts.
SELECT DISTINCT *, CASE WHEN p0 >= p1 AND p0 >= p2 THEN 0 WHEN p1 >= p2 THEN 1 ELSE 2 END AS predicted
FROM model_outputs WHERE isfinite(p0) AND isfinite(p1) AND isfinite(p2)
