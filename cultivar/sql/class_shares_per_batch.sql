WITH p AS (SELECT model_name, model_version, batch_id, prediction, count(*) AS n FROM dsr WHERE prediction IS NOT NULL GROUP BY ALL)
SELECT model_name, model_version, batch_id, prediction, n, sum(n) OVER (PARTITION BY model_name, model_version, batch_id)::BIGINT AS batch_size,
       100.0 * n / sum(n) OVER (PARTITION BY model_name, model_version, batch_id) AS pct
FROM p
