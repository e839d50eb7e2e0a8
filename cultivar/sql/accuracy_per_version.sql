SELECT model_name, model_version, count(*) AS n, count(*) FILTER (WHERE prediction = actual) AS n_correct,
       count(*) FILTER (WHERE prediction = actual)::DOUBLE / count(*) AS accuracy
FROM ls GROUP BY model_name, model_version
