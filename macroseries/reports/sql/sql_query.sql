SELECT d.area_id, d.period_year, gdp_growth_pct, avg_inflation_pct,
       count(s.id) AS employment_rows, max(s.value) AS max_unemployment_pct
FROM economic_dashboard d
LEFT JOIN stg_economic_indicators s
       ON s.area_id = d.area_id AND s.period_year = d.period_year
      AND s.indicator_type = 'employment'
WHERE d.period_year BETWEEN 2005 AND 2024 AND gdp_growth_pct < 0
GROUP BY ALL
