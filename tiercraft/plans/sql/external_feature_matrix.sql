WITH codes AS (SELECT DISTINCT primary_language, primary_language_encoded AS code FROM {{clean_profiles}}),
profiles AS (
    SELECT users.*, coalesce(code, (SELECT count(*) FROM codes)) AS primary_language_encoded
    FROM {{adapt_external_users}} AS users LEFT JOIN codes USING (primary_language)
), featured AS {{rounded_features}}
SELECT * FROM {{base_features}}
