-- The merged indicator table with its stored ids. A new row never ties with another on load time.
SELECT m.*, id
FROM upsert_indicators m LEFT JOIN raw_indicators USING (area_id, source, series_code, period_date)
