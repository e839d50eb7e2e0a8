SELECT s.score_id, s.prediction, p.class_name AS predicted_class, s.actual, a.class_name AS actual_class
FROM dsr s LEFT JOIN class_names p ON p.label = s.prediction LEFT JOIN class_names a ON a.label = s.actual
