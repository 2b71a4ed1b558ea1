WITH figures AS (
    SELECT area_id, period_year, metric, figure::DOUBLE AS figure
    FROM economic_dashboard
    UNPIVOT (figure FOR metric IN (remittance_yoy_pct, gdp_growth_pct, avg_inflation_pct))
)
SELECT x.area_id, x.metric AS metric_x, y.metric AS metric_y,
       y.period_year - x.period_year AS lag_years, count(*) AS years_used,
       CASE WHEN count(DISTINCT x.figure) > 1 AND count(DISTINCT y.figure) > 1
            THEN corr(x.figure, y.figure) END AS correlation
FROM figures x
JOIN figures y ON y.area_id = x.area_id AND y.metric < x.metric
              AND y.period_year - x.period_year IN (0, 1)
GROUP BY x.area_id, metric_x, metric_y, lag_years
HAVING years_used >= 3
