SELECT row_id, developer_id, actual, predicted, if(actual > predicted, 'under', 'over') AS error_kind,
       features.* EXCLUDE (row_id, developer_tier)
FROM {{labelled_calls}} JOIN {{extended_features}} AS features USING (row_id)
WHERE model_name = 'svm' AND actual <> predicted
