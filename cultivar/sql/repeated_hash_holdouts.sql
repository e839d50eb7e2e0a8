WITH reps AS (SELECT range::INT AS repeat FROM range(1, 6)),
u AS (SELECT reps.repeat, us.row_id, us.label,
        ('0x' || substr(md5('42/' || reps.repeat::VARCHAR || ':' || us.row_id::VARCHAR), 1, 15))::BIGINT AS h FROM us, reps),
r AS (SELECT *, row_number() OVER (PARTITION BY repeat ORDER BY h, row_id) - 1 AS pos FROM u)
SELECT repeat, row_id, label, CASE WHEN pos < ceil(round(0.2 * (SELECT count(*) FROM us), 9)) THEN 'test' ELSE 'train' END AS split FROM r
