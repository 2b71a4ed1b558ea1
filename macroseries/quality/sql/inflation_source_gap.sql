SELECT area_id, period_year, count(*) AS readings,
       ratio(sum(inflation_pct), count(*), 2) AS avg_inflation_pct, inflation_pct_wb,
       avg_inflation_pct - inflation_pct_wb AS gap_points
FROM cpi_trend
WHERE inflation_pct IS NOT NULL AND inflation_pct_wb IS NOT NULL
GROUP BY area_id, period_year, inflation_pct_wb
