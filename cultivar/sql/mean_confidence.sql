SELECT model_name, model_version, count(*) AS n, avg(list_max(probabilities)) AS mean_confidence
FROM dsr WHERE probabilities IS NOT NULL AND len(probabilities) > 0 GROUP BY ALL
