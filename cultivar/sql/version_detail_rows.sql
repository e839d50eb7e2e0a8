SELECT st.model_name, st.version, st.stage, substr(st.run_id, 1, 8) || '...' AS run_short,
  (SELECT value FROM fm WHERE fm.run_id = st.run_id AND fm.metric_key = 'accuracy') AS accuracy,
  (SELECT value FROM fm WHERE fm.run_id = st.run_id AND fm.metric_key = 'f1_macro') AS f1,
  substr(vv.description, 1, 50) AS description
FROM st JOIN vv USING (model_name, version)
