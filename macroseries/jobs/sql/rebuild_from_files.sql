SELECT table_name, area_id, source, item, period_date, frequency, value, remittance_usd,
       remittance_pct_gdp, TIMESTAMPTZ '2026-06-01 08:00:00+00' AS loaded_at
FROM landed_records
QUALIFY row_number() OVER (PARTITION BY table_name, area_id, source, item, period_date
                           ORDER BY file_id DESC, pos DESC) = 1
