WITH n AS (
  SELECT lower(regexp_replace(species, '^[ \t]+|[ \t]+$', '', 'g')) AS class_name, count(*) AS n_rows
  FROM (SELECT DISTINCT ON (row_id) * FROM specimens ORDER BY row_id) WHERE species IS NOT NULL GROUP BY 1
)
SELECT class_name, (row_number() OVER (ORDER BY class_name COLLATE C) - 1)::INT AS code, n_rows::BIGINT AS n_rows FROM n
