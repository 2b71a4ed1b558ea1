SELECT file_id, pos, area_id, series_code, date_text, value, value_status
FROM page_points
WHERE point_year >= 2000
