SELECT * FROM upsert_indicators
