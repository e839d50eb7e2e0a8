WITH keys AS (SELECT DISTINCT model_name, model_version, batch_id, row_id FROM ls),
shared AS (
  SELECT a.model_name, a.model_version AS v1, b.model_version AS v2, count(*) AS n
  FROM keys a JOIN keys b ON a.model_name = b.model_name AND a.batch_id = b.batch_id AND a.row_id = b.row_id
  WHERE a.model_version < b.model_version GROUP BY ALL
),
top AS (SELECT * FROM shared ORDER BY n DESC, model_name, v1, v2 LIMIT 1),
vk AS (
  SELECT model_name, v1 AS v, CASE WHEN regexp_full_match(v1, '[0-9]+') THEN 0 ELSE 1 END AS g FROM top
  UNION ALL SELECT model_name, v2, CASE WHEN regexp_full_match(v2, '[0-9]+') THEN 0 ELSE 1 END FROM top
),
roles AS (
  SELECT model_name, v, row_number() OVER (ORDER BY g, CASE WHEN g = 0 THEN v::BIGINT END, v) AS r FROM vk
),
firsts AS (
  SELECT l.model_name, l.model_version, l.batch_id, l.row_id, arg_min(l.prediction, l.score_id) AS prediction, arg_min(l.actual, l.score_id) AS actual
  FROM ls l JOIN roles ON roles.model_name = l.model_name AND roles.v = l.model_version GROUP BY ALL
),
champ AS (SELECT f.* FROM firsts f JOIN roles ON roles.v = f.model_version AND roles.r = 1),
chall AS (SELECT f.* FROM firsts f JOIN roles ON roles.v = f.model_version AND roles.r = 2)
SELECT c.actual, c.prediction AS champion, d.prediction AS challenger, count(*) AS n
FROM champ c JOIN chall d USING (batch_id, row_id) GROUP BY ALL
