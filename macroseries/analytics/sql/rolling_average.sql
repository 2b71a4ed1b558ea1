WITH dated AS (
    SELECT area_id, source, frequency, country_destination, period_date,
           first(remittance_usd ORDER BY loaded_at DESC, id DESC) AS remittance_usd
    FROM clean_remittances
    GROUP BY ALL
)
SELECT * EXCLUDE (total), ratio(total, amounts_used, 2) AS rolling_avg_usd,
       ratio(total, amounts_used * 1000000000::BIGINT, 3) AS rolling_avg_bn
FROM (SELECT *, count(remittance_usd) OVER w::INT AS amounts_used,
             sum(remittance_usd) OVER w AS total
      FROM dated
      WINDOW w AS (PARTITION BY area_id, source, frequency, country_destination
                   ORDER BY period_date ROWS 2 PRECEDING))
