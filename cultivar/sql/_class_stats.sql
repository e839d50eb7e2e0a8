SELECT model_name, model_version, k AS label,
  count(*) FILTER (WHERE actual = k) AS support,
  count(*) FILTER (WHERE actual = k AND prediction = k) AS tp,
  count(*) FILTER (WHERE prediction = k AND actual <> k) AS fp,
  count(*) FILTER (WHERE actual = k AND prediction <> k) AS fn
FROM ls JOIN (SELECT DISTINCT model_name, model_version, actual AS k FROM ls UNION SELECT DISTINCT model_name, model_version, prediction FROM ls) kk
  USING (model_name, model_version)
GROUP BY model_name, model_version, k
