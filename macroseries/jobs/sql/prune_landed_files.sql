WITH stated (table_name, file_id, pos, area_id, series_code, period_date) AS (
    SELECT 'indicator_pages', file_id, pos, area_id, series_code, period_date
    FROM points_to_indicators
    UNION
    SELECT 'indicator_pages', file_id, pos, area_id, series_code, make_date(point_year, 1, 1)
    FROM page_points
    WHERE series_code IN ('BX.TRF.PWKR.CD.DT', 'BX.TRF.PWKR.DT.GD.ZS')
      AND point_year >= 2000 AND value_text IS NOT NULL
    UNION
    SELECT 'stat_cubes', file_id, pos, area_id, series_code, period_date FROM read_jsonstat_series
    UNION
    SELECT 'remittance_sheets', file_id, row_no, area_id, '', period_date FROM read_monthly_csv
), placed AS (
    SELECT table_name, file_id,
           row_number() OVER (PARTITION BY table_name, area_id, series_code, period_date
                              ORDER BY file_id DESC, pos DESC) AS place
    FROM stated
), every_file (table_name, file_id, area_id) AS (
    SELECT 'indicator_pages', file_id, area_id FROM indicator_pages
    UNION ALL SELECT 'stat_cubes', file_id, area_id FROM stat_cubes
    UNION ALL SELECT 'remittance_sheets', file_id, area_id FROM remittance_sheets
)
SELECT table_name, file_id, area_id, count(place) AS figures,
       count(*) FILTER (place = 1) AS winners,
       CASE WHEN winners > 0 THEN 'keep' WHEN figures > 0 THEN 'superseded'
            ELSE 'unused' END AS verdict
FROM every_file LEFT JOIN placed USING (table_name, file_id)
GROUP BY table_name, file_id, area_id
