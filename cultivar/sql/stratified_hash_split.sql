WITH u AS (SELECT row_id, label, ('0x' || substr(md5('42:' || row_id::VARCHAR), 1, 15))::BIGINT AS h FROM us),
c AS (SELECT label, count(*) AS m, floor(round(0.2 * count(*), 9)) AS base, 0.2 * count(*) - floor(round(0.2 * count(*), 9)) AS rem FROM u GROUP BY label),
t AS (SELECT ceil(round(0.2 * sum(m), 9)) - sum(base) AS extra FROM c),
q AS (SELECT c.label, c.base + CASE WHEN row_number() OVER (ORDER BY c.rem DESC, c.label) <= t.extra THEN 1 ELSE 0 END AS quota FROM c, t),
r AS (SELECT u.*, row_number() OVER (PARTITION BY label ORDER BY h, row_id) - 1 AS pos FROM u)
SELECT r.row_id, r.label, CASE WHEN r.pos < q.quota THEN 'test' ELSE 'train' END AS split FROM r JOIN q USING (label)
