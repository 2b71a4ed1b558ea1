WITH usable_points AS (
    SELECT file_id FROM page_points JOIN series_catalog USING (series_code)
    WHERE source = 'WORLD_BANK' AND point_year >= 2000 AND value_status IN ('ok', 'unreadable')
), per_file AS (
    SELECT area_id, 'WORLD_BANK' AS source, series_code,
           (SELECT count(*) FROM page_points WHERE file_id = f.file_id) AS offered,
           (SELECT count(*) FROM usable_points WHERE file_id = f.file_id) AS kept
    FROM indicator_pages f
    UNION ALL
    SELECT area_id, 'PSA', series_code,
           (SELECT count(*) FROM cube_pairs WHERE file_id = f.file_id),
           (SELECT count(*) FROM read_jsonstat_series WHERE file_id = f.file_id)
    FROM stat_cubes f
    WHERE doc_kind = 'data'
    UNION ALL
    SELECT area_id, 'BSP', 'MONTHLY_SHEET',
           (SELECT count(*) FROM sheet_rows WHERE file_id = f.file_id),
           (SELECT count(*) FROM read_monthly_csv WHERE file_id = f.file_id)
    FROM remittance_sheets f
)
SELECT area_id, source, series_code, count(*) AS files,
       count(*) FILTER (offered = 0) AS empty_files,
       sum(kept)::BIGINT AS accepted, sum(offered - kept)::BIGINT AS rejected,
       CASE WHEN accepted = 0 THEN 'failed' WHEN empty_files > 0 THEN 'partial' ELSE 'ok' END
           AS status
FROM per_file
GROUP BY area_id, source, series_code
