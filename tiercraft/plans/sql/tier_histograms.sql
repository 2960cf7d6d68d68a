WITH charted AS (
    SELECT *, if(column_name = 'language_entropy', 35, 40) AS n_bins FROM {{numeric_cells}}
    WHERE column_name IN ('assessed_score', 'language_entropy', 'activity_decay_lambda')
)
SELECT * FROM {{binned_cells}}
