WITH u AS (SELECT row_id, label, ('0x' || substr(md5('42:' || row_id::VARCHAR), 1, 15))::BIGINT AS h FROM us),
c AS (SELECT label, (sum(count(*)) OVER (ORDER BY label) - count(*)) % 5 AS off FROM u GROUP BY label),
r AS (SELECT u.*, row_number() OVER (PARTITION BY label ORDER BY h, row_id) - 1 AS pos FROM u)
SELECT r.row_id, r.label, ((c.off + r.pos) % 5 + 1)::INT AS fold FROM r JOIN c USING (label)
