WITH voted AS {{soft_vote}},
batch AS (SELECT * FROM {{extended_features}} WHERE row_id IN (SELECT row_id FROM voted))
SELECT row_id,
       round_even(least(0.65 * (raw_score * 100) + 0.35 * [16.5, 46.5, 83][tier + 1]::DOUBLE, 100) * 10, 0) / 10
           AS score,
       tier, tier_name, round_even(greatest(p0, p1, p2) * 1000, 0) / 1000 AS confidence,
       round_even(p0 * 1000, 0) / 1000 AS prob_beginner, round_even(p1 * 1000, 0) / 1000 AS prob_intermediate,
       round_even(p2 * 1000, 0) / 1000 AS prob_expert
FROM {{batch_dimensions}} JOIN voted USING (row_id) JOIN {{tier_names}} ON tier = predicted
