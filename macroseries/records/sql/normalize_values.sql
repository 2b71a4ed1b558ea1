SELECT seq, number(written, 20, 6) AS value,
       CASE WHEN written IS NULL THEN 'missing'
            WHEN value IS NOT NULL THEN 'ok'
            WHEN is_numeric(written) THEN 'invalid'
            ELSE 'unreadable' END AS value_status
FROM (SELECT DISTINCT seq, value AS written FROM indicator_records)
