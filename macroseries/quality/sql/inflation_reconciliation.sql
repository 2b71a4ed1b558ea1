SELECT m.area_id, m.month_start, m.inflation_pct AS published_pct,
       percent(m.cpi_index - e.cpi_index, e.cpi_index) AS implied_pct,
       published_pct - implied_pct AS gap_points, abs(gap_points) > 0.5 AS mismatch
FROM prices_by_month m
LEFT JOIN prices_by_month e
       ON e.area_id = m.area_id AND e.month_start = m.month_start - INTERVAL 12 MONTH
WHERE m.inflation_pct IS NOT NULL
