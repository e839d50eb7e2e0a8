WITH kk AS (SELECT DISTINCT model_name, model_version, actual AS k FROM ls UNION SELECT DISTINCT model_name, model_version, prediction FROM ls),
c AS (SELECT model_name, model_version, actual, prediction, count(*) AS n FROM ls GROUP BY ALL)
SELECT a.model_name, a.model_version, a.k AS actual, p.k AS predicted, coalesce(c.n, 0)::BIGINT AS n
FROM kk a JOIN kk p USING (model_name, model_version)
LEFT JOIN c ON c.model_name = a.model_name AND c.model_version = a.model_version AND c.actual = a.k AND c.prediction = p.k
