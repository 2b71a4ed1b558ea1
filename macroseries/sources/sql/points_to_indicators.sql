SELECT file_id, pos, area_id, source, series_code, series_name,
       make_date(point_year, 1, 1) AS period_date, 'ANNUAL' AS frequency, value, unit, country_code
FROM page_points JOIN series_catalog USING (series_code)
WHERE source = 'WORLD_BANK' AND measure = 'value' AND point_year >= 2000
  AND value_status IN ('ok', 'unreadable')
