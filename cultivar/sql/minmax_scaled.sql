WITH r AS (SELECT *, CASE WHEN collected_at < TIMESTAMPTZ '2026-05-01 00:00:00+00' THEN 'train' ELSE 'test' END AS split FROM us),
s AS (SELECT min(stem_length_cm) la, max(stem_length_cm) ha, min(stem_width_cm) lb, max(stem_width_cm) hb,
             min(bract_length_cm) lc, max(bract_length_cm) hc, min(bract_width_cm) ld, max(bract_width_cm) hd FROM r WHERE split = 'train')
SELECT row_id, split,
  CASE WHEN ha = la THEN 0.0 ELSE (stem_length_cm - la) / (ha - la) END AS stem_length_cm,
  CASE WHEN hb = lb THEN 0.0 ELSE (stem_width_cm - lb) / (hb - lb) END AS stem_width_cm,
  CASE WHEN hc = lc THEN 0.0 ELSE (bract_length_cm - lc) / (hc - lc) END AS bract_length_cm,
  CASE WHEN hd = ld THEN 0.0 ELSE (bract_width_cm - ld) / (hd - ld) END AS bract_width_cm
FROM r, s
