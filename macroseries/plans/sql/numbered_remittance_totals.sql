-- The remittance mart with each row's place in its area's order.
SELECT area_id, period_year, period_date, source, remittance_usd, remittance_usd_bn,
       remittance_pct_gdp, ofw_count, period_label,
       earlier AS prev_remittance_usd,
       ratio(total, amounts * 1000000000, 3) AS remittance_3yr_avg_bn,
       remittance_usd - earlier AS remittance_yoy_change_usd,
       percent(remittance_usd - earlier, earlier) AS remittance_yoy_pct,
       place
FROM (
    SELECT *,
           row_number() OVER w AS place,
           lag(remittance_usd) OVER w AS earlier,
           sum(remittance_usd) OVER (w ROWS 2 PRECEDING) AS total,
           count(remittance_usd) OVER (w ROWS 2 PRECEDING) AS amounts
    FROM select_annual_totals
    WINDOW w AS (PARTITION BY area_id
                 ORDER BY period_year, source, period_date, remittance_usd NULLS FIRST,
                          remittance_pct_gdp NULLS FIRST, ofw_count NULLS FIRST))
