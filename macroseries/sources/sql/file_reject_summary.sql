WITH verdicts AS (
    SELECT 'WORLD_BANK' AS source, d.file_id, d.area_id,
           CASE WHEN d.points IS NULL THEN 'unreadable_file'
                WHEN p.pos IS NULL THEN 'empty_file'
                WHEN c.series_code IS NULL THEN 'unlisted_series'
                WHEN coalesce(p.point_year, 0) = 0 THEN 'bad_date'
                WHEN p.point_year < 2000 THEN 'early_year'
                WHEN p.value_status IN ('missing', 'invalid') THEN p.value_status || '_value'
           END AS reject_reason
    FROM page_documents d
    LEFT JOIN page_points p ON p.file_id = d.file_id
    LEFT JOIN series_catalog c ON c.series_code = d.series_code AND c.source = 'WORLD_BANK'
    UNION ALL
    SELECT 'PSA', d.file_id, d.area_id,
           CASE WHEN NOT d.readable THEN 'unreadable_file'
                WHEN p.pos IS NULL THEN 'empty_file'
                WHEN c.series_code IS NULL THEN 'unlisted_series'
                WHEN period(p.label) IS NULL THEN 'bad_date'
                WHEN number(p.cell, 20, 6) IS NULL AND is_numeric(p.cell) THEN 'invalid_value' END
    FROM cube_documents d
    LEFT JOIN cube_pairs p ON p.file_id = d.file_id
    LEFT JOIN series_catalog c ON c.series_code = d.series_code AND c.source = 'PSA'
    WHERE d.doc_kind = 'data'
    UNION ALL
    SELECT 'BSP', file_id, area_id,
           CASE coalesce(fault, 'empty') WHEN 'none' THEN NULL WHEN 'empty' THEN 'empty_file'
                WHEN 'short' THEN 'short_row' WHEN 'early' THEN 'early_year'
                ELSE 'bad_' || fault END
    FROM remittance_sheets LEFT JOIN sheet_rows USING (file_id, area_id)
)
SELECT source, reject_reason, count(*) AS items,
       count(DISTINCT file_id) AS files, count(DISTINCT area_id) AS areas
FROM verdicts
WHERE reject_reason IS NOT NULL
GROUP BY ALL
