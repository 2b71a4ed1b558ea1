SELECT area_id, period_year, gdp_usd_bn, gdp_growth_pct, gdp_per_capita_usd,
       avg_cpi_index, avg_inflation_pct, remittance_usd_bn, remittance_pct_gdp, remittance_yoy_pct,
       percent(remittance_usd_bn, gdp_usd_bn) AS remit_to_gdp_pct_computed
FROM gdp_trend
FULL JOIN annual_cpi_average USING (area_id, period_year)
FULL JOIN (SELECT * FROM numbered_remittance_totals
           QUALIFY place = max(place) OVER (PARTITION BY area_id, period_year))
     USING (area_id, period_year)
