WITH u AS (SELECT row_id, label, ('0x' || substr(md5('42:' || row_id::VARCHAR), 1, 15))::BIGINT AS h FROM us),
r AS (SELECT *, row_number() OVER (ORDER BY h, row_id) - 1 AS pos FROM u)
SELECT row_id, label, CASE WHEN pos < ceil(0.2 * (SELECT count(*) FROM us)) THEN 'test' ELSE 'train' END AS split FROM r
