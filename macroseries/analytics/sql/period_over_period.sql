SELECT *, value - prev_value AS value_change, percent(value - prev_value, prev_value) AS change_pct
FROM (SELECT *, lag(period_date) OVER w AS prev_period_date, lag(value) OVER w AS prev_value
      FROM values_by_date
      WINDOW w AS (PARTITION BY area_id, source, series_code ORDER BY period_date))
