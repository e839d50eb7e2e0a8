SELECT row_id, stem_length_cm, stem_width_cm, bract_length_cm, bract_width_cm,
  CASE WHEN stem_length_cm IS NULL THEN 'missing: stem_length_cm' WHEN stem_width_cm IS NULL THEN 'missing: stem_width_cm'
       WHEN bract_length_cm IS NULL THEN 'missing: bract_length_cm' WHEN bract_width_cm IS NULL THEN 'missing: bract_width_cm' END AS error
FROM ds
