WITH weights AS (
    SELECT account_id, name, count(*) AS weight, count(*) / sum(count(*)) OVER (PARTITION BY account_id) AS p
    FROM (SELECT owner_id AS account_id, unnest(list_distinct(language_names)) AS name FROM dev_repos)
    GROUP BY account_id, name
)
SELECT account_id, count(name)::INT AS language_count,
       coalesce(string_agg(name, ',' ORDER BY name), '') AS languages_used,
       coalesce(first(name ORDER BY weight DESC, name), 'Unknown') AS primary_language,
       coalesce(round(sum(-p * log2(p + 1e-9)), 4), 0) AS language_entropy,
       coalesce(sum(weight) / total_repos, 0) AS languages_per_repo_avg
FROM {{repo_rollup}} LEFT JOIN weights USING (account_id)
GROUP BY account_id, total_repos
