WITH predictions AS {{labelled_calls}},
tiers AS (SELECT * FROM {{tier_metrics}} WHERE n_support + n_predicted > 0)
SELECT model_name, tier_name AS row_name, precision_value, recall_value, f1_value, n_support FROM tiers
UNION ALL
SELECT model_name, 'macro', avg(COLUMNS('_value$')), sum(n_support)::BIGINT FROM tiers GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted', sum(COLUMNS('_value$') * n_support) / sum(n_support), sum(n_support)::BIGINT
FROM tiers GROUP BY model_name
UNION ALL
SELECT model_name, 'accuracy', avg((actual = predicted)::INT) AS share, share, share, count(*)
FROM predictions GROUP BY model_name
