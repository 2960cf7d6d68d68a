SELECT * FROM (VALUES (0, 'Beginner'), (1, 'Intermediate'), (2, 'Expert')) AS tiers (tier, tier_name)
