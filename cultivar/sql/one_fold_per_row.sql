SELECT row_id, label, row_number() OVER (ORDER BY row_id)::INT AS fold FROM us
