-- The successful calls whose profile has a tier.
SELECT row_id, model_name, developer_id, profile_type, developer_tier AS actual, predicted
FROM {{successful_calls}} JOIN dev_profiles USING (row_id)
WHERE developer_tier IN (0, 1, 2)
