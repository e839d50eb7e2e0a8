WITH r AS (SELECT *, CASE WHEN collected_at < TIMESTAMPTZ '2026-05-01 00:00:00+00' THEN 'train' ELSE 'test' END AS split FROM us),
tr AS (SELECT * FROM r WHERE split = 'train'), te AS (SELECT * FROM r WHERE split = 'test'),
d AS (
  SELECT te.row_id AS q, te.label AS qlabel, tr.row_id AS t, tr.label AS tl,
    sqrt((te.stem_length_cm - tr.stem_length_cm) * (te.stem_length_cm - tr.stem_length_cm) + (te.stem_width_cm - tr.stem_width_cm) * (te.stem_width_cm - tr.stem_width_cm)
       + (te.bract_length_cm - tr.bract_length_cm) * (te.bract_length_cm - tr.bract_length_cm) + (te.bract_width_cm - tr.bract_width_cm) * (te.bract_width_cm - tr.bract_width_cm)) AS dist
  FROM te, tr
),
nb AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY q ORDER BY dist, t) AS rk FROM d) WHERE rk <= 5),
v AS (SELECT q, qlabel, c.label AS cl, count(*) FILTER (WHERE nb.tl = c.label) AS n FROM nb, class_names c GROUP BY q, qlabel, c.label),
best AS (SELECT q, qlabel, arg_min(cl, (-n, cl)) AS prediction, list(n::DOUBLE / 5 ORDER BY cl) AS probabilities FROM v GROUP BY q, qlabel)
SELECT q AS row_id, qlabel AS label, prediction::INT AS prediction, probabilities FROM best
