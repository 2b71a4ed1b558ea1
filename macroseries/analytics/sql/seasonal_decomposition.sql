WITH positive AS (
    SELECT area_id, date_trunc('month', period_date)::DATE AS month_start,
           first(remittance_usd ORDER BY period_date, loaded_at DESC, id DESC) AS remittance_usd
    FROM clean_remittances
    WHERE source = 'BSP' AND frequency = 'MONTHLY' AND country_destination = 'ALL'
      AND remittance_usd > 0
    GROUP BY ALL
), trends AS (
    SELECT *, month(month_start) AS month_no,
           CASE WHEN lag(month_start, 6) OVER w + INTERVAL 12 MONTH = lead(month_start, 6) OVER w
                THEN (sum(remittance_usd) OVER (w ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
                      + (lag(remittance_usd, 6) OVER w + lead(remittance_usd, 6) OVER w) / 2) / 12
           END AS trend_usd
    FROM positive
    WINDOW w AS (PARTITION BY area_id ORDER BY month_start)
), factors AS (
    SELECT area_id, month_no,
           CASE WHEN count(factor) OVER a = 12 THEN factor / avg(factor) OVER a END
               AS seasonal_factor
    FROM (SELECT area_id, month_no, avg(remittance_usd / trend_usd) AS factor
          FROM trends GROUP BY ALL)
    WINDOW a AS (PARTITION BY area_id)
)
SELECT area_id, month_start, remittance_usd, trend_usd, seasonal_factor,
       remittance_usd / seasonal_factor AS adjusted_usd
FROM trends JOIN factors USING (area_id, month_no)
