WITH d AS (
  SELECT a.row_id AS q, a.label AS ql, b.row_id AS t, b.label AS tl,
    sqrt((a.stem_length_cm - b.stem_length_cm) * (a.stem_length_cm - b.stem_length_cm) + (a.stem_width_cm - b.stem_width_cm) * (a.stem_width_cm - b.stem_width_cm)
       + (a.bract_length_cm - b.bract_length_cm) * (a.bract_length_cm - b.bract_length_cm) + (a.bract_width_cm - b.bract_width_cm) * (a.bract_width_cm - b.bract_width_cm)) AS dist
  FROM us a, us b WHERE a.row_id <> b.row_id
),
nb AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY q ORDER BY dist, t) AS rk FROM d) WHERE rk <= 5),
v AS (SELECT q, ql, tl, count(*) AS n FROM nb GROUP BY ALL),
best AS (SELECT q, ql, arg_min(tl, (-n, tl)) AS prediction FROM v GROUP BY q, ql)
SELECT q AS row_id, ql AS label, prediction::INT AS prediction, prediction = ql AS correct FROM best
