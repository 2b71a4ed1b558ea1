WITH summed AS (
    SELECT area_id, year(month_start)::INT AS period_year, count(*) AS reported,
           sum(remittance_usd) AS monthly_sum_usd
    FROM amounts_by_month
    GROUP BY ALL
), published AS (
    SELECT area_id, period_year,
           first(remittance_usd ORDER BY period_date, loaded_at DESC, id DESC) AS annual_usd
    FROM select_annual_totals
    WHERE source = 'WORLD_BANK' AND remittance_usd IS NOT NULL
    GROUP BY ALL
)
SELECT area_id, period_year, coalesce(reported, 0)::INT AS months_reported, monthly_sum_usd,
       annual_usd,
       CASE WHEN reported = 12 THEN percent(monthly_sum_usd - annual_usd, annual_usd) END AS gap_pct
FROM summed FULL JOIN published USING (area_id, period_year)
