WITH cells AS {{engineered_cells}},
pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, nullif(corr(a.v, b.v), 'NaN') AS pearson_r
    FROM cells AS a JOIN cells AS b ON a.row_id = b.row_id AND a.feature < b.feature
    GROUP BY ALL
)
SELECT *, abs(pearson_r) > 0.9 AS is_severe,
       row_number() OVER (ORDER BY round(abs(pearson_r), 9) DESC, feature_a, feature_b)::INT AS pair_rank
FROM pairs WHERE abs(pearson_r) > 0.75
