-- Every cell that a data rule looks at, as text.
WITH wide AS (
    SELECT 'raw_indicators' AS table_name, area_id, year(period_date)::INT AS period_year,
           ['source', 'series_code', 'period_date'] AS names,
           [source, series_code, period_date::TEXT] AS cells
    FROM raw_indicators
    UNION ALL
    SELECT 'raw_remittances', area_id, year(period_date)::INT,
           ['source', 'period_date', 'country_destination'],
           [source, period_date::TEXT, country_destination]
    FROM raw_remittances
    UNION ALL
    SELECT 'stg_ofw_remittances', area_id, period_year,
           ['source', 'period_date', 'country_destination'],
           [source, period_date::TEXT, country_destination]
    FROM stg_ofw_remittances
    UNION ALL
    SELECT 'stg_economic_indicators', area_id, period_year,
           ['series_code', 'period_date', 'value', 'indicator_type', 'country_code'],
           [series_code, period_date::TEXT, value::TEXT, indicator_type, country_code]
    FROM stg_economic_indicators
    UNION ALL
    SELECT 'gdp_trend', area_id, period_year, ['period_year', 'gdp_usd_bn'],
           [period_year::TEXT, gdp_usd_bn::TEXT]
    FROM gdp_trend
    UNION ALL
    SELECT 'cpi_trend', area_id, period_year, ['period_date', 'period_year'],
           [period_date::TEXT, period_year::TEXT]
    FROM cpi_trend
    UNION ALL
    SELECT 'remittance_trend', area_id, period_year, ['period_year', 'remittance_usd'],
           [period_year::TEXT, remittance_usd::TEXT]
    FROM remittance_trend
    UNION ALL
    SELECT 'economic_dashboard', area_id, period_year, ['period_year'], [period_year::TEXT]
    FROM economic_dashboard
)
SELECT table_name, area_id, period_year, unnest(names) AS column_name, unnest(cells) AS cell
FROM wide
