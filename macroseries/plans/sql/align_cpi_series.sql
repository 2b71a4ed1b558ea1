SELECT area_id, period_date,
       max(value) FILTER (series_code = 'CPI_ALL_ITEMS') AS cpi_index,
       max(value) FILTER (series_code = 'CPI_YOY_CHANGE') AS inflation_pct
FROM values_by_date
WHERE source = 'PSA' AND series_code IN ('CPI_ALL_ITEMS', 'CPI_YOY_CHANGE')
GROUP BY ALL
