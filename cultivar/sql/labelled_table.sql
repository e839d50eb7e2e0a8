SELECT row_id, stem_length_cm, stem_width_cm, bract_length_cm, bract_width_cm, label FROM ds
