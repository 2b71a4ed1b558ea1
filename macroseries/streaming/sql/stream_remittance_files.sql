SELECT * FROM ingest_remittance_sheets
ANTI JOIN merge_remittance_measures USING (area_id, source, period_date, country_destination)
UNION ALL BY NAME
SELECT w.* REPLACE (coalesce(s.frequency, w.frequency) AS frequency),
       TIMESTAMPTZ '2026-06-01 08:00:00+00' AS loaded_at
FROM merge_remittance_measures w
LEFT JOIN raw_remittances s USING (area_id, source, period_date, country_destination)
