SELECT DISTINCT * FROM monitor_log
WHERE logged_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 30 DAY AND logged_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
