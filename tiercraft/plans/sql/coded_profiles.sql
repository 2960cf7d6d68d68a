-- The raw profiles with the code of their language.
SELECT *, (dense_rank() OVER (ORDER BY coalesce(primary_language, 'nan')) - 1)::INT AS primary_language_encoded
FROM {{finite_profiles}}
