SELECT game_id, ai_feature_text FROM gold_features
