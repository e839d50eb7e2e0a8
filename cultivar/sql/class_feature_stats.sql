WITH l AS (SELECT * FROM ds WHERE label IS NOT NULL),
long AS (
  SELECT label, 'stem_length_cm' AS feature, stem_length_cm AS v FROM l UNION ALL
  SELECT label, 'stem_width_cm', stem_width_cm FROM l UNION ALL
  SELECT label, 'bract_length_cm', bract_length_cm FROM l UNION ALL
  SELECT label, 'bract_width_cm', bract_width_cm FROM l
)
SELECT long.label, c.class_name, feature, count(v) AS count,
       round_even(avg(v), 1) AS mean, round_even(min(v), 1) AS min, round_even(max(v), 1) AS max
FROM long LEFT JOIN class_names c ON c.label = long.label
GROUP BY long.label, c.class_name, feature
