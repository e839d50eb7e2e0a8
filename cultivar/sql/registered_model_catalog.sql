SELECT m.model_name, coalesce(v.n, 0)::BIGINT AS n_versions, v.latest AS latest_version, m.created_at, m.updated_at,
  CASE WHEN m.d IS NULL OR length(trim(m.d)) = 0 THEN 'N/A' ELSE m.d END AS description
FROM (SELECT model_name, min(event_time) AS created_at, max(event_time) AS updated_at,
             arg_max(description, seq) FILTER (WHERE action = 'create') AS d FROM le GROUP BY 1) m
LEFT JOIN (SELECT model_name, count(*) AS n, max(version) AS latest FROM vv WHERE del_seq IS NULL GROUP BY 1) v USING (model_name)
