SELECT row_number() OVER (ORDER BY count(*) DESC, language_name)::INT AS language_rank, language_name,
       count(*) AS n_mentions
FROM (SELECT unnest(string_split(coalesce(languages_used, 'nan'), ',')) AS language_name FROM dev_profiles)
GROUP BY language_name
QUALIFY language_rank <= 10
