WITH recent AS (
  SELECT * FROM monitor_log
  WHERE logged_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 30 DAY AND logged_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
),
pick AS (SELECT model_name FROM recent GROUP BY 1 ORDER BY count(*) DESC, model_name LIMIT 1)
SELECT DISTINCT r.* FROM recent r JOIN pick USING (model_name)
