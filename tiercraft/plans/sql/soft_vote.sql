WITH calls AS {{successful_calls}},
votes AS (
    SELECT row_id, (3 * gbm.p0 + 2 * mlp.p0 + 2 * svm.p0) / 7 AS p0,
           (3 * gbm.p1 + 2 * mlp.p1 + 2 * svm.p1) / 7 AS p1, (3 * gbm.p2 + 2 * mlp.p2 + 2 * svm.p2) / 7 AS p2
    FROM calls AS gbm JOIN calls AS mlp USING (row_id) JOIN calls AS svm USING (row_id)
    WHERE gbm.model_name = 'gbm' AND mlp.model_name = 'mlp' AND svm.model_name = 'svm'
)
SELECT *, CASE WHEN p0 >= p1 AND p0 >= p2 THEN 0 WHEN p1 >= p2 THEN 1 ELSE 2 END AS predicted FROM votes
