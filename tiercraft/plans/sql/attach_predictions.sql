SELECT row_id, developer_id, developer_tier,
       max(predicted) FILTER (model_name = 'gbm') AS tier_gbm,
       max(predicted) FILTER (model_name = 'mlp') AS tier_mlp,
       max(predicted) FILTER (model_name = 'svm') AS tier_svm,
       max(predicted) FILTER (model_name = 'logistic') AS tier_logistic,
       max(predicted) FILTER (model_name = 'forest') AS tier_forest
FROM dev_profiles LEFT JOIN {{successful_calls}} USING (row_id)
GROUP BY ALL
