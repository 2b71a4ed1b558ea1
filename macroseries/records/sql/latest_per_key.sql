SELECT area_id, source, series_code, period_date, seq, series_name, frequency, value, unit,
       country_code, notes, landed_at
FROM accepted_indicators
QUALIFY seq = max(seq) OVER (PARTITION BY area_id, source, series_code, period_date)
