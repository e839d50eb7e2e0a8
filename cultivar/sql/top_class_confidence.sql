WITH p AS (SELECT score_id, model_name, probabilities FROM dsr WHERE probabilities IS NOT NULL AND len(probabilities) > 0)
SELECT score_id, model_name, (list_position(probabilities, list_max(probabilities)) - 1)::INT AS top_label,
       c.class_name AS predicted_class, list_max(probabilities) AS confidence
FROM p LEFT JOIN class_names c ON c.label = list_position(probabilities, list_max(probabilities)) - 1
