SELECT model_name, model_version, sum(support)::BIGINT AS n, sum(tp)::DOUBLE / sum(support) AS accuracy,
  sum(precision * support) / sum(support) AS precision_weighted, sum(recall * support) / sum(support) AS recall_weighted,
  sum(f1 * support) / sum(support) AS f1_weighted
FROM cm GROUP BY model_name, model_version
