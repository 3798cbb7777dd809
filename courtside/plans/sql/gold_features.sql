SELECT * FROM gold_features
