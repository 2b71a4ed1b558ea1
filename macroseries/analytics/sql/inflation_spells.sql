WITH rates AS (
    SELECT *, max(month_start) OVER (PARTITION BY area_id) AS last_month,
           lag(inflation_pct) OVER w > 4
               AND lag(month_start) OVER w = month_start - INTERVAL 1 MONTH AS continues
    FROM prices_by_month
    WHERE inflation_pct IS NOT NULL
    WINDOW w AS (PARTITION BY area_id ORDER BY month_start)
)
SELECT area_id, start_month, max(month_start) AS end_month, count(*)::INT AS spell_months,
       max(inflation_pct) AS peak_pct,
       first(month_start ORDER BY inflation_pct DESC, month_start) AS peak_month,
       end_month = max(last_month) AS ongoing
FROM (SELECT *, max(if(continues, NULL, month_start))
                    OVER (PARTITION BY area_id ORDER BY month_start) AS start_month
      FROM rates
      WHERE inflation_pct > 4)
GROUP BY area_id, start_month
