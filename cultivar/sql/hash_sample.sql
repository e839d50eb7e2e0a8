SELECT row_id, stem_length_cm, stem_width_cm, bract_length_cm, bract_width_cm FROM ds
ORDER BY ('0x' || substr(md5('42:' || row_id::VARCHAR), 1, 15))::BIGINT, row_id LIMIT 5
