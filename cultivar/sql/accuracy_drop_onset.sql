WITH per AS (
  SELECT model_name, scored_at, COUNT(*) AS n, SUM(CASE WHEN prediction = actual THEN 1 ELSE 0 END) AS k FROM ls GROUP BY ALL
), run AS (
  SELECT *, SUM(n) OVER up - n AS nb, SUM(k) OVER up - k AS kb, SUM(n) OVER every AS nn, SUM(k) OVER every AS kk
  FROM per WINDOW up AS (PARTITION BY model_name ORDER BY scored_at), every AS (PARTITION BY model_name)
), drops AS (
  SELECT *, kb / nb - (kk - kb) / (nn - nb) AS gap FROM run WHERE nb > 0
), best AS (
  SELECT *, gap * SQRT(nb::DOUBLE * (nn - nb) / nn) AS s FROM drops
  QUALIFY ROW_NUMBER() OVER (PARTITION BY model_name ORDER BY ROUND(gap * SQRT(nb::DOUBLE * (nn - nb) / nn), 9) DESC, scored_at) = 1
)
SELECT m.model_name, m.n_rows, b.scored_at AS onset, b.nb::BIGINT AS n_before, (b.nn - b.nb)::BIGINT AS n_after,
  b.kb / b.nb AS accuracy_before, (b.kk - b.kb) / (b.nn - b.nb) AS accuracy_after, b.gap AS "drop", b.s AS score
FROM (SELECT model_name, SUM(n)::BIGINT AS n_rows FROM per GROUP BY 1) m
LEFT JOIN best b ON b.model_name = m.model_name AND ROUND(b.s, 9) > 0
