SELECT mart, area_id, count(*) AS row_count,
       min(period_year) AS first_year, max(period_year) AS last_year
FROM (SELECT 'gdp_trend' AS mart, area_id, period_year FROM gdp_trend
      UNION ALL SELECT 'cpi_trend', area_id, period_year FROM cpi_trend
      UNION ALL SELECT 'remittance_trend', area_id, period_year FROM remittance_trend
      UNION ALL SELECT 'economic_dashboard', area_id, period_year FROM economic_dashboard)
GROUP BY ALL
