SELECT DISTINCT seq, area_id, r.source, upper(stripped(r.series_code)) AS series_code,
       c.series_code IS NOT NULL AS known,
       c.series_name AS catalog_name, c.unit AS catalog_unit, c.frequency AS catalog_frequency,
       CASE WHEN known THEN coalesce(r.frequency = c.frequency, false) END AS frequency_agrees
FROM indicator_records r
LEFT JOIN series_catalog c ON c.source = r.source AND c.series_code = upper(stripped(r.series_code))
