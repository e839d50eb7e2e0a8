WITH t AS (SELECT * FROM us WHERE collected_at < TIMESTAMPTZ '2026-05-01 00:00:00+00'),
te AS (SELECT * FROM us WHERE collected_at >= TIMESTAMPTZ '2026-05-01 00:00:00+00'),
e AS (SELECT 1e-9 * greatest(var_pop(stem_length_cm), var_pop(stem_width_cm), var_pop(bract_length_cm), var_pop(bract_width_cm)) AS eps, count(*) AS total FROM t),
m AS (
  SELECT label, ln(count(*) / any_value(e.total)) AS lp,
    avg(stem_length_cm) AS m1, var_pop(stem_length_cm) + any_value(e.eps) AS v1, avg(stem_width_cm) AS m2, var_pop(stem_width_cm) + any_value(e.eps) AS v2,
    avg(bract_length_cm) AS m3, var_pop(bract_length_cm) + any_value(e.eps) AS v3, avg(bract_width_cm) AS m4, var_pop(bract_width_cm) + any_value(e.eps) AS v4
  FROM t, e GROUP BY label
),
s AS (
  SELECT te.row_id, te.label AS actual, c.label AS k,
    CASE WHEN m.label IS NULL THEN NULL ELSE m.lp
      - 0.5 * ln(2 * pi() * m.v1) - (te.stem_length_cm - m.m1) ^ 2 / (2 * m.v1)
      - 0.5 * ln(2 * pi() * m.v2) - (te.stem_width_cm - m.m2) ^ 2 / (2 * m.v2)
      - 0.5 * ln(2 * pi() * m.v3) - (te.bract_length_cm - m.m3) ^ 2 / (2 * m.v3)
      - 0.5 * ln(2 * pi() * m.v4) - (te.bract_width_cm - m.m4) ^ 2 / (2 * m.v4) END AS score
  FROM te CROSS JOIN class_names c LEFT JOIN m ON m.label = c.label
),
x AS (SELECT *, max(score) OVER (PARTITION BY row_id) AS top FROM s),
p AS (
  SELECT row_id, actual, arg_min(k, (score IS NULL, -score, k))::INT AS prediction, list(coalesce(exp(score - top), 0) ORDER BY k) AS e
  FROM x GROUP BY row_id, actual
)
SELECT row_id, actual AS label, prediction, list_transform(e, lambda v: v / list_sum(e)) AS probabilities FROM p
