WITH d AS (SELECT DISTINCT ON (row_id) * FROM specimens ORDER BY row_id),
c AS (
  SELECT 'stem_length_cm' AS "column", count(*) FILTER (WHERE stem_length_cm IS NULL) AS n_null, count(*) FILTER (WHERE isnan(stem_length_cm)) AS n_nan FROM d UNION ALL
  SELECT 'stem_width_cm', count(*) FILTER (WHERE stem_width_cm IS NULL), count(*) FILTER (WHERE isnan(stem_width_cm)) FROM d UNION ALL
  SELECT 'bract_length_cm', count(*) FILTER (WHERE bract_length_cm IS NULL), count(*) FILTER (WHERE isnan(bract_length_cm)) FROM d UNION ALL
  SELECT 'bract_width_cm', count(*) FILTER (WHERE bract_width_cm IS NULL), count(*) FILTER (WHERE isnan(bract_width_cm)) FROM d UNION ALL
  SELECT 'label', count(*) FILTER (WHERE label IS NULL), 0 FROM d
),
a AS (SELECT * FROM c UNION ALL SELECT 'total', sum(n_null), sum(n_nan) FROM c)
SELECT "column", n_null::BIGINT AS n_null, n_nan::BIGINT AS n_nan, (n_null + n_nan)::BIGINT AS n_missing, (SELECT count(*) FROM d) AS n_rows FROM a
