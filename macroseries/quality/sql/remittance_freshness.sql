SELECT source, frequency, max(period_date) AS latest_period, count(*) AS row_count
FROM raw_remittances
GROUP BY ALL
