WITH t AS (SELECT * FROM us WHERE collected_at < TIMESTAMPTZ '2026-05-01 00:00:00+00'),
e AS (SELECT 1e-9 * greatest(var_pop(stem_length_cm), var_pop(stem_width_cm), var_pop(bract_length_cm), var_pop(bract_width_cm)) AS eps, count(*) AS total FROM t)
SELECT label, count(*) AS n,
  avg(stem_length_cm) AS mean_stem_length_cm, avg(stem_width_cm) AS mean_stem_width_cm,
  avg(bract_length_cm) AS mean_bract_length_cm, avg(bract_width_cm) AS mean_bract_width_cm,
  var_pop(stem_length_cm) + any_value(e.eps) AS var_stem_length_cm, var_pop(stem_width_cm) + any_value(e.eps) AS var_stem_width_cm,
  var_pop(bract_length_cm) + any_value(e.eps) AS var_bract_length_cm, var_pop(bract_width_cm) + any_value(e.eps) AS var_bract_width_cm,
  count(*) / any_value(e.total) AS prior
FROM t, e GROUP BY label
