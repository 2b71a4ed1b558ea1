SELECT w.* REPLACE (coalesce(s.frequency, w.frequency) AS frequency)
FROM rebuild_from_files w
LEFT JOIN stored_figures s USING (table_name, area_id, source, item, period_date)
UNION ALL
SELECT * FROM stored_figures
ANTI JOIN rebuild_from_files USING (table_name, area_id, source, item, period_date)
