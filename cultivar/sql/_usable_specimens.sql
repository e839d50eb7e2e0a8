SELECT * FROM ds
WHERE label IS NOT NULL AND stem_length_cm IS NOT NULL AND stem_width_cm IS NOT NULL
  AND bract_length_cm IS NOT NULL AND bract_width_cm IS NOT NULL
