SELECT r.model_name, r.version, r.run_id, r.seq AS reg_seq, r.event_time AS reg_time, r.description,
  (SELECT min(d.seq) FROM le d WHERE d.model_name = r.model_name AND d.action = 'delete' AND d.version = r.version AND d.seq > r.seq) AS del_seq
FROM (SELECT * EXCLUDE (version), row_number() OVER (PARTITION BY model_name ORDER BY seq)::INT AS version FROM le WHERE action = 'register') r
