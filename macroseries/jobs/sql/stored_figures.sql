-- Both raw tables as one list.
SELECT 'raw_indicators' AS table_name, area_id, source, series_code AS item, period_date, frequency,
       value, NULL::DECIMAL(20,2) AS remittance_usd, NULL::DECIMAL(10,4) AS remittance_pct_gdp,
       loaded_at
FROM raw_indicators
UNION ALL
SELECT 'raw_remittances', area_id, source, country_destination, period_date, frequency,
       NULL, remittance_usd, remittance_pct_gdp, loaded_at
FROM raw_remittances
