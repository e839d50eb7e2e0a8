WITH rows AS (SELECT * FROM dsr WHERE actual IS NOT NULL AND probabilities IS NOT NULL),
scores AS (
  SELECT model_name, model_version, actual, unnest(range(len(probabilities)))::INT AS label, unnest(probabilities) AS score FROM rows
),
known AS (SELECT * FROM scores WHERE score IS NOT NULL AND NOT isnan(score)),
pos AS (SELECT * FROM known WHERE actual = label),
neg AS (SELECT * FROM known WHERE actual <> label),
sizes AS (SELECT model_name, model_version, label, count(*) FILTER (WHERE actual = label) AS n_positive, count(*) FILTER (WHERE actual <> label) AS n_negative FROM known GROUP BY ALL),
pairs AS (
  SELECT p.model_name, p.model_version, p.label, avg(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS roc_auc
  FROM pos p JOIN neg n ON p.model_name = n.model_name AND p.model_version = n.model_version AND p.label = n.label GROUP BY ALL
)
SELECT model_name, model_version, label, n_positive, n_negative, roc_auc FROM pairs JOIN sizes USING (model_name, model_version, label)
