SELECT seq, area_id, source, typed_period AS period_date, frequency, typed_usd AS remittance_usd,
       typed_share AS remittance_pct_gdp,
       coalesce(country_destination, 'ALL') AS country_destination,
       typed_count AS ofw_count, notes, landed_at
FROM remittance_verdicts
WHERE reject_reason IS NULL
