WITH calls AS {{labelled_calls}},
shared AS (
    SELECT own.model_name, own.actual, own.predicted, svm.predicted AS rival
    FROM calls AS own JOIN calls AS svm USING (row_id) WHERE own.model_name <> 'svm' AND svm.model_name = 'svm'
), models AS (
    WITH predictions AS (SELECT * FROM shared) SELECT * FROM {{tier_metrics}}
), baseline AS (
    WITH predictions AS (SELECT * REPLACE (rival AS predicted) FROM shared) SELECT * FROM {{tier_metrics}}
)
SELECT model_name, tier, models.n_support, models.f1_value, models.recall_value,
       models.f1_value - baseline.f1_value AS f1_change, models.recall_value - baseline.recall_value AS recall_change
FROM models JOIN baseline USING (model_name, tier)
