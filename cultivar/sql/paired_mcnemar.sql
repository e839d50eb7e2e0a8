WITH t AS (
  SELECT coalesce(sum(n), 0) AS n_pairs,
    coalesce(sum(n) FILTER (WHERE champion = actual AND challenger = actual), 0) AS both_right,
    coalesce(sum(n) FILTER (WHERE champion = actual AND challenger <> actual), 0) AS b,
    coalesce(sum(n) FILTER (WHERE champion <> actual AND challenger = actual), 0) AS c,
    coalesce(sum(n) FILTER (WHERE champion <> actual AND challenger <> actual), 0) AS both_wrong
  FROM sc
),
x AS (SELECT *, CASE WHEN b + c = 0 THEN 0.0 ELSE (abs(b - c) - 1) ^ 2 / (b + c) END AS chi2 FROM t),
-- Upper tail of chi-square with 1 d.f.: erfc(sqrt(chi2 / 2)) by Abramowitz and Stegun 7.1.26.
y AS (SELECT *, sqrt(chi2 / 2) AS z, 1 / (1 + 0.3275911 * sqrt(chi2 / 2)) AS tt FROM x)
SELECT n_pairs::BIGINT AS n_pairs, both_right::BIGINT AS both_right, b::BIGINT AS b, c::BIGINT AS c, both_wrong::BIGINT AS both_wrong, chi2,
  CASE WHEN b + c = 0 THEN 1.0 ELSE
    (((((1.061405429 * tt - 1.453152027) * tt + 1.421413741) * tt - 0.284496736) * tt + 0.254829592) * tt) * exp(-z * z) END AS p_value,
  CASE WHEN b + c = 0 THEN false ELSE
    (((((1.061405429 * tt - 1.453152027) * tt + 1.421413741) * tt - 0.284496736) * tt + 0.254829592) * tt) * exp(-z * z) < 0.05 END AS significant
FROM y
