SELECT model_name, model_version, label, support::BIGINT AS support, tp::BIGINT AS tp, fp::BIGINT AS fp, fn::BIGINT AS fn, precision, recall, f1 FROM cm
