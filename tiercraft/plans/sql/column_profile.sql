WITH kinds AS (
    SELECT column_name, (row_number() OVER () - 1)::INT AS column_no,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END
               AS type_name
    FROM (DESCRIBE dev_profiles)
), counts AS (
    SELECT column_name, count(*) - count(v) AS n_null, count(DISTINCT v) AS n_distinct,
           first(v ORDER BY row_id) AS first_number, NULL AS first_text
    FROM {{numeric_cells}} GROUP BY column_name
    UNION ALL
    SELECT column_name, count(*) - count(v), count(DISTINCT v), NULL, first(v ORDER BY row_id)
    FROM dev_profiles UNPIVOT INCLUDE NULLS (
        v FOR column_name IN (developer_id, primary_language, languages_used, profile_type))
    GROUP BY column_name
)
SELECT * FROM kinds JOIN counts USING (column_name)
