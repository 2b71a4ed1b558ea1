SELECT area_id, source, series_code, period_date, frequency, value, remittance_usd,
       remittance_pct_gdp
FROM landed_records
