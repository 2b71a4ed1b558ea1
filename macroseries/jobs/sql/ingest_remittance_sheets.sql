WITH winners AS (
    SELECT * FROM read_monthly_csv
    QUALIFY row_number() OVER (PARTITION BY area_id, period_date
                               ORDER BY file_id DESC, row_no DESC) = 1
)
SELECT area_id, source, period_date, country_destination,
       coalesce(s.frequency, w.frequency) AS frequency, w.remittance_usd,
       NULL::DECIMAL(10,4) AS remittance_pct_gdp, NULL::INT AS ofw_count, w.notes,
       TIMESTAMPTZ '2026-06-01 08:00:00+00' AS loaded_at
FROM winners w LEFT JOIN raw_remittances s USING (area_id, source, period_date, country_destination)
UNION ALL BY NAME
SELECT * EXCLUDE (id)
FROM raw_remittances ANTI JOIN winners USING (area_id, source, period_date, country_destination)
