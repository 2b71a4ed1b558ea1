SELECT area_id, period_year,
       ratio(sum(cpi_index), count(cpi_index), 2) AS avg_cpi_index,
       ratio(sum(inflation_pct), count(inflation_pct), 2) AS avg_inflation_pct
FROM cpi_trend
WHERE cpi_index IS NOT NULL
GROUP BY area_id, period_year
