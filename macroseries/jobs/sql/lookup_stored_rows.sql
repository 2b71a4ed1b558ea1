WITH indicators AS (
    SELECT id, area_id, source, series_code AS item, period_date, frequency, value,
           NULL::DECIMAL(20,2) AS remittance_usd, NULL::DECIMAL(10,4) AS remittance_pct_gdp,
           loaded_at
    FROM raw_indicators
), remittances AS (
    SELECT id, area_id, source, country_destination AS item, period_date, frequency,
           NULL::DECIMAL(20,6) AS value, remittance_usd, remittance_pct_gdp, loaded_at
    FROM raw_remittances
)
SELECT 'indicator_series' AS lookup_name, * FROM indicators
WHERE item = 'CPI_ALL_ITEMS' AND year(period_date) = 2024
UNION ALL SELECT 'indicator_source', * FROM indicators WHERE source = 'WORLD_BANK'
UNION ALL SELECT 'remittance_dates', * FROM remittances WHERE year(period_date) = 2024
UNION ALL SELECT 'remittance_source', * FROM remittances WHERE source = 'BSP'
