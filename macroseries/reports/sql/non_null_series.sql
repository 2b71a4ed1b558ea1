SELECT area_id, metric, period_date, metric_value
FROM (
    SELECT area_id, period_date, unnest(['cpi_index', 'inflation_pct']) AS metric,
           unnest([cpi_index, inflation_pct]) AS metric_value
    FROM cpi_trend
    UNION ALL
    SELECT area_id, period_date, unnest(['remittance_pct_gdp', 'remittance_yoy_pct']),
           unnest([remittance_pct_gdp, remittance_yoy_pct])
    FROM remittance_trend)
WHERE year(period_date) BETWEEN 2005 AND 2024 AND metric_value IS NOT NULL
