SELECT s.score_id, s.row_id, s.prediction, d.label, (s.prediction = d.label) AS correct
FROM dsr s LEFT JOIN (SELECT DISTINCT ON (row_id) row_id, label FROM specimens ORDER BY row_id) d ON d.row_id = s.row_id
