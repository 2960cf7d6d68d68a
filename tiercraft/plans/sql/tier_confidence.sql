SELECT row_id, model_name, tier, tier_name, round_even(greatest(p0, p1, p2) * 1000, 0) / 1000 AS confidence,
       round_even(p0 * 1000, 0) / 1000 AS prob_beginner, round_even(p1 * 1000, 0) / 1000 AS prob_intermediate,
       round_even(p2 * 1000, 0) / 1000 AS prob_expert
FROM {{successful_calls}} JOIN {{tier_names}} ON tier = predicted
