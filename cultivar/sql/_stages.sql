WITH tr AS (
  SELECT t.model_name, t.version, t.seq, t.event_time, t.stage, coalesce(t.archive_existing, false) AS ae,
         lead(t.seq) OVER (PARTITION BY t.model_name, t.version ORDER BY t.seq) AS until
  FROM le t JOIN vv v ON v.model_name = t.model_name AND v.version = t.version
  WHERE t.action = 'transition' AND t.seq > v.reg_seq AND (v.del_seq IS NULL OR t.seq < v.del_seq)
),
stays AS (
  SELECT s.*, (SELECT min(a.seq) FROM tr a WHERE a.ae AND a.stage IN ('Staging', 'Production') AND a.model_name = s.model_name
               AND a.stage = s.stage AND a.version <> s.version AND a.seq > s.seq AND (s.until IS NULL OR a.seq < s.until)) AS ended
  FROM tr s
),
-- Every moment at which a version gets a stage, changed or not.
marks AS (
  SELECT model_name, version, seq, stage FROM stays
  UNION ALL SELECT model_name, version, ended, 'Archived' FROM stays WHERE ended IS NOT NULL
),
changes AS (
  SELECT *, lag(stage, 1, 'None') OVER (PARTITION BY model_name, version ORDER BY seq) AS before FROM marks
),
state AS (
  SELECT model_name, version, arg_max(stage, seq) AS stage, max(seq) FILTER (WHERE stage <> before) AS changed FROM changes GROUP BY ALL
)
SELECT v.model_name, v.version, v.run_id, coalesce(s.stage, 'None') AS stage, coalesce(e.event_time, v.reg_time) AS updated_at
FROM vv v LEFT JOIN state s USING (model_name, version) LEFT JOIN le e ON e.model_name = v.model_name AND e.seq = s.changed
WHERE v.del_seq IS NULL
