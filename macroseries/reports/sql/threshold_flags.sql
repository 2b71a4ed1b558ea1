SELECT *, CASE WHEN metric_value IS NULL THEN NULL
               WHEN metric = 'inflation_pct'
                   THEN if(metric_value > 4, 'above_target', 'not_above_target')
               ELSE if(metric_value >= 0, 'up', 'down') END AS flag
FROM (
    SELECT area_id, 'inflation_pct' AS metric, period_date, inflation_pct AS metric_value
    FROM cpi_trend
    UNION ALL
    SELECT area_id, 'gdp_growth_pct', period_date, gdp_growth_pct FROM gdp_trend
    UNION ALL
    SELECT area_id, 'remittance_yoy_pct', period_date, remittance_yoy_pct FROM remittance_trend)
WHERE year(period_date) BETWEEN 2005 AND 2024
