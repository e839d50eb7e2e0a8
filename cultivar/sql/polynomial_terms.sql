-- Degree-2 terms of the four features in graded order, no bias column.
SELECT row_id,
  stem_length_cm AS "stem_length_cm",
  stem_width_cm AS "stem_width_cm",
  bract_length_cm AS "bract_length_cm",
  bract_width_cm AS "bract_width_cm",
  stem_length_cm * stem_length_cm AS "stem_length_cm^2",
  stem_length_cm * stem_width_cm AS "stem_length_cm stem_width_cm",
  stem_length_cm * bract_length_cm AS "stem_length_cm bract_length_cm",
  stem_length_cm * bract_width_cm AS "stem_length_cm bract_width_cm",
  stem_width_cm * stem_width_cm AS "stem_width_cm^2",
  stem_width_cm * bract_length_cm AS "stem_width_cm bract_length_cm",
  stem_width_cm * bract_width_cm AS "stem_width_cm bract_width_cm",
  bract_length_cm * bract_length_cm AS "bract_length_cm^2",
  bract_length_cm * bract_width_cm AS "bract_length_cm bract_width_cm",
  bract_width_cm * bract_width_cm AS "bract_width_cm^2"
FROM us
