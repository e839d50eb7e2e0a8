SELECT row_id, dataset, collected_at,
       CASE WHEN isnan(stem_length_cm) THEN NULL ELSE stem_length_cm END AS stem_length_cm,
       CASE WHEN isnan(stem_width_cm) THEN NULL ELSE stem_width_cm END AS stem_width_cm,
       CASE WHEN isnan(bract_length_cm) THEN NULL ELSE bract_length_cm END AS bract_length_cm,
       CASE WHEN isnan(bract_width_cm) THEN NULL ELSE bract_width_cm END AS bract_width_cm,
       species, label
FROM (SELECT DISTINCT ON (row_id) * FROM specimens ORDER BY row_id)
