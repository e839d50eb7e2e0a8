WITH m AS (SELECT avg(stem_length_cm) a, avg(stem_width_cm) b, avg(bract_length_cm) c, avg(bract_width_cm) d FROM ds)
SELECT row_id, coalesce(stem_length_cm, m.a) AS stem_length_cm, coalesce(stem_width_cm, m.b) AS stem_width_cm,
       coalesce(bract_length_cm, m.c) AS bract_length_cm, coalesce(bract_width_cm, m.d) AS bract_width_cm, label
FROM ds, m
