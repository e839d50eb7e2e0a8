WITH r AS (SELECT *, CASE WHEN collected_at < TIMESTAMPTZ '2026-05-01 00:00:00+00' THEN 'train' ELSE 'test' END AS split FROM us),
s AS (SELECT avg(stem_length_cm) ma, stddev_pop(stem_length_cm) sa, avg(stem_width_cm) mb, stddev_pop(stem_width_cm) sb,
             avg(bract_length_cm) mc, stddev_pop(bract_length_cm) sc, avg(bract_width_cm) md, stddev_pop(bract_width_cm) sd FROM r WHERE split = 'train')
SELECT row_id, split,
  (stem_length_cm - ma) / CASE WHEN sa = 0 THEN 1 ELSE sa END AS stem_length_cm,
  (stem_width_cm - mb) / CASE WHEN sb = 0 THEN 1 ELSE sb END AS stem_width_cm,
  (bract_length_cm - mc) / CASE WHEN sc = 0 THEN 1 ELSE sc END AS bract_length_cm,
  (bract_width_cm - md) / CASE WHEN sd = 0 THEN 1 ELSE sd END AS bract_width_cm
FROM r, s
