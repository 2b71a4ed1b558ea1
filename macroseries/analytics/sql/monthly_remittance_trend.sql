SELECT m.*, percent(m.remittance_usd - e.remittance_usd, e.remittance_usd) AS yoy_pct,
       sum(m.remittance_usd)
           OVER (PARTITION BY m.area_id, year(m.month_start) ORDER BY m.month_start) AS ytd_usd,
       CASE WHEN lag(m.month_start, 11) OVER w = m.month_start - INTERVAL 11 MONTH
            THEN sum(m.remittance_usd) OVER (w ROWS 11 PRECEDING) END AS trailing_12m_usd
FROM amounts_by_month m
LEFT JOIN amounts_by_month e
       ON e.area_id = m.area_id AND e.month_start = m.month_start - INTERVAL 12 MONTH
WINDOW w AS (PARTITION BY m.area_id ORDER BY m.month_start)
