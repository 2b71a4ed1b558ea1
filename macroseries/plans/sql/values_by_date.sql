-- One value per series and date.
SELECT area_id, source, series_code, period_date, value
FROM clean_indicators
QUALIFY row_number() OVER (PARTITION BY area_id, source, series_code, period_date
                           ORDER BY loaded_at DESC, id DESC) = 1
