SELECT table_name, reject_reason, coalesce(field, '<null>') AS bad_text, count(*) AS records,
       count(DISTINCT area_id) AS areas,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM (
    SELECT 'indicator_records' AS table_name, reject_reason, area_id, landed_at,
           to_json(v) ->> reject_reason AS field
    FROM indicator_verdicts v
    UNION ALL
    SELECT 'remittance_records', reject_reason, area_id, landed_at, to_json(v) ->> reject_reason
    FROM remittance_verdicts v)
WHERE reject_reason IS NOT NULL
GROUP BY ALL
