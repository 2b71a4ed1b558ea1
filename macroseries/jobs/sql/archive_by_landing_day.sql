WITH arrivals (table_name, id, area_id, landed_at, body) AS (
    SELECT 'indicator_records', seq, area_id, landed_at, '' FROM indicator_records
    UNION ALL SELECT 'remittance_records', seq, area_id, landed_at, '' FROM remittance_records
    UNION ALL SELECT 'indicator_pages', file_id, area_id, landed_at, body FROM indicator_pages
    UNION ALL SELECT 'stat_cubes', file_id, area_id, landed_at, body FROM stat_cubes
    UNION ALL SELECT 'remittance_sheets', file_id, area_id, landed_at, body FROM remittance_sheets
)
SELECT table_name, make_timestamp(epoch_us(landed_at))::DATE AS landed_day, count(*) AS row_count,
       count(DISTINCT area_id) AS areas, min(id) AS min_id, max(id) AS max_id,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM arrivals
GROUP BY ALL
