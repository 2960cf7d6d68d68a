WITH profiles AS {{finite_profiles}},
bounded AS (
    SELECT scored.* REPLACE (
        CASE profile_type WHEN 'boundary_0_1' THEN least(tier, 1) WHEN 'boundary_1_2' THEN greatest(tier, 1)
                          ELSE tier END AS tier)
    FROM {{rule_dimensions}} AS scored JOIN profiles USING (row_id)
)
SELECT * FROM bounded JOIN {{tier_names}} USING (tier)
