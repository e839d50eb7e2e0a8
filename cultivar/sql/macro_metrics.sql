SELECT model_name, model_version, count(*)::INT AS n_classes, avg(precision) AS precision_macro, avg(recall) AS recall_macro, avg(f1) AS f1_macro
FROM cm GROUP BY model_name, model_version
