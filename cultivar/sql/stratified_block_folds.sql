WITH r AS (SELECT row_id, label, row_number() OVER (PARTITION BY label ORDER BY row_id) - 1 AS pos, count(*) OVER (PARTITION BY label) AS m FROM us),
z AS (SELECT *, m // 5 AS q, m % 5 AS rr FROM r)
SELECT row_id, label,
  (CASE WHEN pos < (q + 1) * rr THEN pos // (q + 1) ELSE rr + (pos - (q + 1) * rr) // greatest(q, 1) END + 1)::INT AS fold
FROM z
