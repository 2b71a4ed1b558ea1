SELECT period_year, count(*) AS areas, sum(gdp_usd_bn) AS total_gdp_bn,
       sum(remittance_usd_bn) AS total_remittance_bn,
       ratio(sum(weight * gdp_growth_pct), sum(weight), 2) AS weighted_growth_pct,
       median(avg_inflation_pct::DECIMAL(29,3)) AS median_inflation_pct,
       count(*) FILTER (avg_inflation_pct > 4) AS areas_above_target
FROM (SELECT *, if(gdp_usd_bn > 0 AND gdp_growth_pct IS NOT NULL, gdp_usd_bn, NULL) AS weight
      FROM economic_dashboard)
GROUP BY period_year
