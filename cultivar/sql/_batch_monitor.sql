WITH sz AS (SELECT model_name, model_version, batch_id, max(scored_at) AS logged_at, count(*) AS batch_size FROM dsr GROUP BY ALL),
lb AS (SELECT * FROM dsr WHERE prediction IS NOT NULL AND actual IS NOT NULL),
kk AS (SELECT DISTINCT model_name, model_version, batch_id, actual AS k FROM lb UNION SELECT DISTINCT model_name, model_version, batch_id, prediction FROM lb),
cs AS (
  SELECT model_name, model_version, batch_id, k,
    count(*) FILTER (WHERE actual = k) AS support, count(*) FILTER (WHERE actual = k AND prediction = k) AS tp,
    count(*) FILTER (WHERE prediction = k AND actual <> k) AS fp, count(*) FILTER (WHERE actual = k AND prediction <> k) AS fn
  FROM lb JOIN kk USING (model_name, model_version, batch_id) GROUP BY ALL
),
m AS (
  SELECT *, coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS p, coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS r,
         coalesce(2.0 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f FROM cs
),
w AS (
  SELECT model_name, model_version, batch_id, sum(tp)::DOUBLE / sum(support) AS accuracy, sum(p * support) / sum(support) AS precision,
         sum(r * support) / sum(support) AS recall, sum(f * support) / sum(support) AS f1_score FROM m GROUP BY ALL
)
SELECT sz.logged_at, sz.model_name, sz.model_version AS version, sz.batch_id, sz.batch_size, w.accuracy IS NOT NULL AS has_labels,
       w.accuracy, w.precision, w.recall, w.f1_score
FROM sz LEFT JOIN w USING (model_name, model_version, batch_id)
