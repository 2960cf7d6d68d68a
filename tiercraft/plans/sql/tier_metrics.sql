-- Per model and tier, the metrics of the enclosing statement's "predictions".
SELECT model_name, tier, tier_name, count(*) FILTER (actual = tier) AS n_support,
       count(*) FILTER (predicted = tier) AS n_predicted,
       count(*) FILTER (actual = tier AND predicted = tier) AS n_right,
       if(n_right = 0, 0, n_right / n_predicted) AS precision_value,
       if(n_right = 0, 0, n_right / n_support) AS recall_value,
       if(n_right = 0, 0, 2 * precision_value * recall_value / (precision_value + recall_value)) AS f1_value
FROM (SELECT *, unnest([0, 1, 2]) AS tier FROM predictions) JOIN {{tier_names}} USING (tier)
GROUP BY model_name, tier, tier_name
