SELECT area_id, period_date AS latest_period, value AS inflation_pct,
       lag(value) OVER w AS prev_inflation_pct,
       CASE WHEN value > 4 THEN if(prev_inflation_pct > 4, 'still_above', 'breached')
            ELSE if(prev_inflation_pct > 4, 'recovered', 'calm') END AS alert_state
FROM latest_per_key
WHERE source = 'PSA' AND series_code = 'CPI_YOY_CHANGE' AND value IS NOT NULL
WINDOW w AS (PARTITION BY area_id ORDER BY period_date)
QUALIFY lead(period_date) OVER w IS NULL
