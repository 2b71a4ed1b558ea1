WITH winners AS (
    SELECT * FROM read_jsonstat_series
    QUALIFY row_number() OVER (PARTITION BY area_id, series_code, period_date
                               ORDER BY file_id DESC, pos DESC) = 1
)
SELECT area_id, source, series_code, period_date, w.series_name,
       coalesce(s.frequency, w.frequency) AS frequency, w.value, w.unit,
       coalesce(s.country_code, w.country_code) AS country_code, NULL::TEXT AS notes,
       TIMESTAMPTZ '2026-06-01 08:00:00+00' AS loaded_at
FROM winners w LEFT JOIN raw_indicators s USING (area_id, source, series_code, period_date)
UNION ALL BY NAME
SELECT * EXCLUDE (id)
FROM raw_indicators ANTI JOIN winners USING (area_id, source, series_code, period_date)
