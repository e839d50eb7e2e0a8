SELECT * FROM monitor_log
UNION ALL BY NAME
SELECT logged_at, model_name, version, batch_id, batch_size, has_labels, accuracy, precision, recall, f1_score FROM bm
