WITH amounts AS (
    SELECT * FROM stg_ofw_remittances
    WHERE frequency = 'ANNUAL' AND remittance_usd IS NOT NULL AND country_destination != 'ALL'
    QUALIFY row_number() OVER (PARTITION BY area_id, source, period_year, country_destination
                               ORDER BY period_date, loaded_at DESC, id DESC) = 1
)
SELECT area_id, source, period_year, rank_no, country_destination, remittance_usd,
       percent(remittance_usd, total) AS share_pct,
       CASE WHEN ofw_count > 0 THEN ratio(remittance_usd, ofw_count, 2) END AS usd_per_worker
FROM (SELECT *, sum(remittance_usd) OVER w AS total,
             row_number() OVER (w ORDER BY remittance_usd DESC, country_destination)::INT AS rank_no
      FROM amounts
      WINDOW w AS (PARTITION BY area_id, source, period_year))
WHERE rank_no <= 5
