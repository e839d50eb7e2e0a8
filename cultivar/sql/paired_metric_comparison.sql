WITH sides AS (
  SELECT 'champion' AS side, actual, champion AS predicted, n FROM sc UNION ALL SELECT 'challenger', actual, challenger, n FROM sc
),
kk AS (SELECT DISTINCT side, actual AS k FROM sides UNION SELECT DISTINCT side, predicted FROM sides),
cs AS (
  SELECT s.side, k, sum(n) FILTER (WHERE actual = k) AS support, sum(n) FILTER (WHERE actual = k AND predicted = k) AS tp,
    sum(n) FILTER (WHERE predicted = k AND actual <> k) AS fp, sum(n) FILTER (WHERE actual = k AND predicted <> k) AS fn
  FROM sides s JOIN kk USING (side) GROUP BY ALL
),
m AS (SELECT side, coalesce(support, 0) AS support, coalesce(tp, 0) AS tp,
        coalesce(coalesce(tp, 0)::DOUBLE / nullif(coalesce(tp, 0) + coalesce(fp, 0), 0), 0) AS p,
        coalesce(coalesce(tp, 0)::DOUBLE / nullif(coalesce(tp, 0) + coalesce(fn, 0), 0), 0) AS r,
        coalesce(2.0 * coalesce(tp, 0) / nullif(2 * coalesce(tp, 0) + coalesce(fp, 0) + coalesce(fn, 0), 0), 0) AS f FROM cs),
w AS (SELECT side, sum(tp)::DOUBLE / sum(support) AS accuracy, sum(p * support) / sum(support) AS precision_weighted,
        sum(r * support) / sum(support) AS recall_weighted, sum(f * support) / sum(support) AS f1_weighted FROM m GROUP BY side),
long AS (UNPIVOT w ON accuracy, precision_weighted, recall_weighted, f1_weighted INTO NAME metric VALUE value),
wide AS (SELECT metric, max(value) FILTER (WHERE side = 'champion') AS champion, max(value) FILTER (WHERE side = 'challenger') AS challenger FROM long GROUP BY metric)
SELECT metric, champion, challenger, challenger - champion AS difference,
  CASE WHEN champion = 0 THEN 0.0 ELSE 100.0 * (challenger - champion) / champion END AS pct_change,
  CASE WHEN round(challenger, 9) > round(champion, 9) THEN 'Challenger' WHEN round(challenger, 9) < round(champion, 9) THEN 'Champion' ELSE 'Tie' END AS winner
FROM wide
