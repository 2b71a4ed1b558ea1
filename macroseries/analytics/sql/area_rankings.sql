WITH ranked AS (
    SELECT metric, period_year, area_id, metric_value,
           rank() OVER (w ORDER BY metric_value DESC) AS rank_no, count(*) OVER w AS areas_ranked
    FROM economic_dashboard
    UNPIVOT (metric_value FOR metric
             IN (gdp_usd_bn, gdp_growth_pct, avg_inflation_pct, remittance_pct_gdp))
    WINDOW w AS (PARTITION BY metric, period_year)
)
SELECT r.*, e.rank_no - r.rank_no AS rank_change
FROM ranked r
LEFT JOIN ranked e
       ON e.metric = r.metric AND e.area_id = r.area_id AND e.period_year = r.period_year - 1
