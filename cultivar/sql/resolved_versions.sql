SELECT m.model_name, max(st.version) AS latest_version,
  max(st.version) FILTER (WHERE st.stage = 'Production') AS production_version,
  max(st.version) FILTER (WHERE st.stage = 'Staging') AS staging_version
FROM (SELECT DISTINCT model_name FROM le) m LEFT JOIN st USING (model_name) GROUP BY m.model_name
