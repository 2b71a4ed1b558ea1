SELECT area_id, source, series_code, series_name, period_date, frequency, value, unit,
       country_code, notes, TIMESTAMPTZ '2026-06-01 08:00:00+00' AS loaded_at
FROM latest_per_key
