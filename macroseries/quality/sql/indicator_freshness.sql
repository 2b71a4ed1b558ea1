SELECT series_code, series_name, max(period_date) AS latest_period, count(*) AS row_count
FROM raw_indicators
GROUP BY ALL
