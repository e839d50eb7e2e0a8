SELECT DISTINCT ON (score_id) * FROM scored_rows ORDER BY score_id
