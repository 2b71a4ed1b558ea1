SELECT table_name, area_id, source, item, frequency,
       max(period_date) AS latest_period, count(*) AS row_count,
       CASE (source, frequency)
           WHEN ('PSA', 'MONTHLY') THEN last_day(last_day(latest_period) + 1) + 21
           WHEN ('BSP', 'MONTHLY') THEN last_day(last_day(latest_period) + 1) + 42
           WHEN ('WORLD_BANK', 'ANNUAL') THEN make_date(year(latest_period) + 2, 5, 31)
       END AS due_date,
       due_date < DATE '2026-02-01' AS overdue
FROM (
    SELECT 'raw_indicators' AS table_name, area_id, source, upper(trim(series_code, ' ')) AS item,
           frequency, period_date
    FROM raw_indicators
    UNION ALL
    SELECT 'raw_remittances', area_id, source,
           coalesce(nullif(trim(country_destination, ' '), ''), 'ALL'), frequency, period_date
    FROM raw_remittances)
GROUP BY table_name, area_id, source, item, frequency
