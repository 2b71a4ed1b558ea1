SELECT file_id, pos, area_id, source, series_code, series_name, period(label) AS period_date,
       frequency, number(cell, 20, 6) AS value, unit, country_code
FROM cube_pairs JOIN series_catalog USING (series_code)
WHERE source = 'PSA' AND period_date IS NOT NULL AND (value IS NOT NULL OR NOT is_numeric(cell))
