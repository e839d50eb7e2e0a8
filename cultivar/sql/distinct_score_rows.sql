SELECT score_id, batch_id, model_name, model_version, row_id, scored_at, ingested_at, prediction, probabilities, actual, error FROM dsr
