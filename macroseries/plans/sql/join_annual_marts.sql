SELECT area_id, period_year, gdp_usd_bn, gdp_growth_pct, gdp_per_capita_usd,
       avg_cpi_index, avg_inflation_pct, remittance_usd_bn, remittance_pct_gdp, remittance_yoy_pct,
       percent(remittance_usd_bn, gdp_usd_bn) AS remit_to_gdp_pct_computed
FROM (
    SELECT * EXCLUDE (period_date) FROM gdp_trend
    LEFT JOIN annual_cpi_average USING (area_id, period_year)
    LEFT JOIN remittance_trend USING (area_id, period_year)
    UNION ALL BY NAME
    SELECT * FROM annual_cpi_average ANTI JOIN gdp_trend USING (area_id, period_year)
    UNION ALL BY NAME
    SELECT * FROM remittance_trend ANTI JOIN gdp_trend USING (area_id, period_year))
