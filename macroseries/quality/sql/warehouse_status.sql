SELECT 'total' AS section, table_name AS item, '' AS detail, NULL::DATE AS latest_period, row_count
FROM table_row_counts
UNION ALL
SELECT 'indicators', * FROM indicator_freshness
UNION ALL
SELECT 'remittances', * FROM remittance_freshness
