-- One value per monthly series and calendar month.
SELECT area_id, source, series_code, date_trunc('month', period_date)::DATE AS month_start, value
FROM clean_indicators
WHERE frequency = 'MONTHLY'
QUALIFY row_number() OVER (PARTITION BY area_id, source, series_code, month_start
                           ORDER BY period_date, loaded_at DESC, id DESC) = 1
