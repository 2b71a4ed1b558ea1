WITH winners AS (
    SELECT * FROM accepted_remittances
    QUALIFY seq = max(seq) OVER (PARTITION BY area_id, source, period_date, country_destination)
)
SELECT area_id, source, period_date, country_destination,
       coalesce(s.frequency, w.frequency) AS frequency, w.remittance_usd, w.remittance_pct_gdp,
       w.ofw_count, w.notes, TIMESTAMPTZ '2026-06-01 08:00:00+00' AS loaded_at
FROM winners w LEFT JOIN raw_remittances s USING (area_id, source, period_date, country_destination)
UNION ALL BY NAME
SELECT * EXCLUDE (id)
FROM raw_remittances ANTI JOIN winners USING (area_id, source, period_date, country_destination)
