SELECT * REPLACE (
    coalesce(nullif(trim(country_destination, ' '), ''), 'ALL') AS country_destination)
FROM raw_remittances
WHERE coalesce(remittance_usd, remittance_pct_gdp) IS NOT NULL
