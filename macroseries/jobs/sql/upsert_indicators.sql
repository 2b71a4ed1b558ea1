SELECT area_id, source, series_code, period_date, w.series_name,
       coalesce(s.frequency, w.frequency) AS frequency, w.value, w.unit,
       coalesce(s.country_code, w.country_code) AS country_code, w.notes, w.loaded_at
FROM conform_to_raw w LEFT JOIN raw_indicators s USING (area_id, source, series_code, period_date)
UNION ALL BY NAME
SELECT * EXCLUDE (id)
FROM raw_indicators ANTI JOIN conform_to_raw USING (area_id, source, series_code, period_date)
