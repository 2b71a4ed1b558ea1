-- Each indicator record once, as delivered, with its typed period and value and its verdict.
SELECT *, period(period_date) AS typed_period, number(value, 20, 6) AS typed_value,
       CASE WHEN coalesce(source, '') NOT IN ('PSA', 'BSP', 'WORLD_BANK') THEN 'source'
            WHEN series_code IS NULL THEN 'series_code'
            WHEN series_name IS NULL THEN 'series_name'
            WHEN typed_period IS NULL THEN 'period_date'
            WHEN coalesce(frequency, '') NOT IN ('MONTHLY', 'QUARTERLY', 'ANNUAL') THEN 'frequency'
            WHEN typed_value IS NULL AND is_numeric(value) THEN 'value'
            WHEN length(country_code) > 3 THEN 'country_code' END AS reject_reason
FROM (SELECT DISTINCT * FROM indicator_records)
