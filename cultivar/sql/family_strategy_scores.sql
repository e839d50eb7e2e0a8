WITH f AS (
  SELECT model_family, strategy, metric, CASE WHEN NOT isnan(test_score) THEN test_score END AS test, CASE WHEN NOT isnan(train_score) THEN train_score END AS train,
         CASE WHEN NOT isnan(fit_seconds) THEN fit_seconds END AS seconds
  FROM fold_scores WHERE search_type = 'none'
),
g AS (
  SELECT model_family, strategy, model_family || '_' || strategy AS label,
    avg(test) FILTER (WHERE metric = 'accuracy') AS accuracy_mean, stddev_pop(test) FILTER (WHERE metric = 'accuracy') AS accuracy_std,
    avg(test) FILTER (WHERE metric = 'f1_macro') AS f1_mean, stddev_pop(test) FILTER (WHERE metric = 'f1_macro') AS f1_std,
    avg(train) FILTER (WHERE metric = 'accuracy') AS train_mean, avg(seconds) FILTER (WHERE metric = 'accuracy') AS fit_seconds
  FROM f WHERE test IS NOT NULL GROUP BY ALL
)
SELECT model_family, strategy, label, accuracy_mean, accuracy_std, f1_mean, f1_std, train_mean - accuracy_mean AS gap, fit_seconds,
       row_number() OVER (ORDER BY round(accuracy_mean, 9) DESC, label) = 1 AS is_best
FROM g WHERE accuracy_mean IS NOT NULL
