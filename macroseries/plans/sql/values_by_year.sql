-- One value per area, year and series of the annual publisher.
SELECT area_id, series_code, period_year, period_date, value
FROM stg_economic_indicators
WHERE source = 'WORLD_BANK'
QUALIFY row_number() OVER (PARTITION BY area_id, series_code, period_year
                           ORDER BY period_date, loaded_at DESC, id DESC) = 1
