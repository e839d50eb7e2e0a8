WITH per AS (SELECT dataset, label, count(*) AS n FROM ds GROUP BY dataset, label),
both_ AS (SELECT dataset, label, n FROM per UNION ALL SELECT NULL, label, sum(n) FROM per GROUP BY label),
tot AS (SELECT dataset, sum(n) AS t FROM per GROUP BY dataset UNION ALL SELECT NULL, sum(n) FROM per)
SELECT b.dataset, b.label, b.n::BIGINT AS n, 100.0 * b.n / t.t AS pct
FROM both_ b JOIN tot t ON b.dataset IS NOT DISTINCT FROM t.dataset
