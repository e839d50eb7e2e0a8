WITH long AS (
  SELECT 'stem_length_cm' AS feature, stem_length_cm AS v FROM ds UNION ALL
  SELECT 'stem_width_cm', stem_width_cm FROM ds UNION ALL
  SELECT 'bract_length_cm', bract_length_cm FROM ds UNION ALL
  SELECT 'bract_width_cm', bract_width_cm FROM ds
)
SELECT feature, (SELECT count(*) FROM ds) AS n_rows, 4 AS n_features,
       (SELECT count(DISTINCT label) FROM ds) AS n_classes,
       count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM long GROUP BY feature
