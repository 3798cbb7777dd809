SELECT * FROM gold_features WHERE ai_feature_text IS NOT NULL AND length(ai_feature_text) > 0
