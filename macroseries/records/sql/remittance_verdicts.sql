-- Each remittance record once, as delivered, with its typed fields and its verdict.
SELECT *, period(period_date) AS typed_period,
       number(remittance_usd, 20, 2) AS typed_usd, number(remittance_pct_gdp, 10, 4) AS typed_share,
       CASE WHEN stripped(ofw_count) SIMILAR TO '[+-]?\d+'
            THEN try_cast(stripped(ofw_count) AS INT) END AS typed_count,
       CASE WHEN coalesce(source, '') NOT IN ('PSA', 'BSP', 'WORLD_BANK') THEN 'source'
            WHEN typed_period IS NULL THEN 'period_date'
            WHEN coalesce(frequency, '') NOT IN ('MONTHLY', 'QUARTERLY', 'ANNUAL') THEN 'frequency'
            WHEN typed_usd IS NULL AND is_numeric(remittance_usd) THEN 'remittance_usd'
            WHEN typed_share IS NULL AND is_numeric(remittance_pct_gdp) THEN 'remittance_pct_gdp'
            WHEN typed_count IS NULL AND ofw_count IS NOT NULL THEN 'ofw_count'
            WHEN typed_usd IS NULL AND typed_share IS NULL THEN 'no_measure' END AS reject_reason
FROM (SELECT DISTINCT * FROM remittance_records)
