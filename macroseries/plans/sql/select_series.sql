SELECT id, area_id, period_date, value
FROM clean_indicators
WHERE source = 'WORLD_BANK' AND series_code = 'NY.GDP.MKTP.CD'
