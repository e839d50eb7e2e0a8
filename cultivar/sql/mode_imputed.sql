WITH long AS (
  SELECT 'a' AS f, stem_length_cm AS v FROM ds UNION ALL SELECT 'b', stem_width_cm FROM ds UNION ALL
  SELECT 'c', bract_length_cm FROM ds UNION ALL SELECT 'd', bract_width_cm FROM ds
),
cnt AS (SELECT f, v, count(*) AS n FROM long WHERE v IS NOT NULL GROUP BY f, v),
best AS (SELECT f, v FROM (SELECT f, v, row_number() OVER (PARTITION BY f ORDER BY n DESC, v ASC) AS r FROM cnt) WHERE r = 1),
m AS (SELECT max(v) FILTER (WHERE f = 'a') a, max(v) FILTER (WHERE f = 'b') b, max(v) FILTER (WHERE f = 'c') c, max(v) FILTER (WHERE f = 'd') d FROM best)
SELECT row_id, coalesce(stem_length_cm, m.a) AS stem_length_cm, coalesce(stem_width_cm, m.b) AS stem_width_cm,
       coalesce(bract_length_cm, m.c) AS bract_length_cm, coalesce(bract_width_cm, m.d) AS bract_width_cm, label
FROM ds, m
