SELECT e.* FROM model_events e JOIN (
  SELECT model_name, max(seq) FILTER (WHERE action = 'delete' AND version IS NULL) AS d FROM model_events GROUP BY 1) x USING (model_name)
WHERE x.d IS NULL OR e.seq > x.d
