WITH long AS (
  SELECT label, 'stem_length_cm' AS feature, stem_length_cm AS v FROM us UNION ALL
  SELECT label, 'stem_width_cm', stem_width_cm FROM us UNION ALL
  SELECT label, 'bract_length_cm', bract_length_cm FROM us UNION ALL
  SELECT label, 'bract_width_cm', bract_width_cm FROM us
),
g AS (SELECT feature, avg(v) AS m, count(*) AS n, count(DISTINCT label) AS c FROM long GROUP BY feature),
j AS (SELECT feature, label, count(*) AS nj, avg(v) AS mj FROM long GROUP BY feature, label),
ss AS (
  SELECT g.feature, g.n, g.c,
    (SELECT sum(j.nj * (j.mj - g.m) * (j.mj - g.m)) FROM j WHERE j.feature = g.feature) AS ssb,
    (SELECT sum((l.v - j.mj) * (l.v - j.mj)) FROM long l JOIN j ON j.feature = l.feature AND j.label = l.label WHERE l.feature = g.feature) AS ssw
  FROM g
)
SELECT feature, CASE WHEN c >= 2 AND n > c AND ssw <> 0 THEN (ssb / (c - 1)) / (ssw / (n - c)) END AS f_score,
       (c - 1)::INT AS df_between, (n - c)::BIGINT AS df_within FROM ss
