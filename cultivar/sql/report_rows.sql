WITH w AS (
  SELECT model_name, model_version, sum(support) AS n, sum(tp)::DOUBLE / sum(support) AS accuracy,
    sum(precision * support) / sum(support) AS pw, sum(recall * support) / sum(support) AS rw, sum(f1 * support) / sum(support) AS fw,
    avg(precision) AS pm, avg(recall) AS rm, avg(f1) AS fm
  FROM cm GROUP BY ALL
)
SELECT cm.model_name, cm.model_version, coalesce(c.class_name, cm.label::VARCHAR) AS row, precision, recall, f1, support::BIGINT AS support
FROM cm LEFT JOIN class_names c ON c.label = cm.label
UNION ALL SELECT model_name, model_version, 'accuracy', NULL, NULL, accuracy, n::BIGINT FROM w
UNION ALL SELECT model_name, model_version, 'macro avg', pm, rm, fm, n::BIGINT FROM w
UNION ALL SELECT model_name, model_version, 'weighted avg', pw, rw, fw, n::BIGINT FROM w
