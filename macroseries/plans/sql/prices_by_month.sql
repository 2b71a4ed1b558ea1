-- The price index and published inflation per area and calendar month.
SELECT area_id, month_start,
       max(value) FILTER (series_code = 'CPI_ALL_ITEMS') AS cpi_index,
       max(value) FILTER (series_code = 'CPI_YOY_CHANGE') AS inflation_pct
FROM (
    SELECT area_id, series_code, date_trunc('month', period_date)::DATE AS month_start, value
    FROM clean_indicators
    WHERE source = 'PSA' AND series_code IN ('CPI_ALL_ITEMS', 'CPI_YOY_CHANGE')
    QUALIFY row_number() OVER (PARTITION BY area_id, series_code, month_start
                               ORDER BY period_date, loaded_at DESC, id DESC) = 1)
GROUP BY ALL
