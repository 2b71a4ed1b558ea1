SELECT 'raw_indicators' AS table_name, count(*) AS row_count FROM raw_indicators
UNION ALL
SELECT 'raw_remittances', count(*) FROM raw_remittances
