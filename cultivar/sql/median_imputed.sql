WITH m AS (SELECT quantile_cont(stem_length_cm, 0.5) a, quantile_cont(stem_width_cm, 0.5) b, quantile_cont(bract_length_cm, 0.5) c, quantile_cont(bract_width_cm, 0.5) d FROM ds)
SELECT row_id, coalesce(stem_length_cm, m.a) AS stem_length_cm, coalesce(stem_width_cm, m.b) AS stem_width_cm,
       coalesce(bract_length_cm, m.c) AS bract_length_cm, coalesce(bract_width_cm, m.d) AS bract_width_cm, label
FROM ds, m
