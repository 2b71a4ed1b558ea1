SELECT *, CASE WHEN value >= 5 * prev_value AND value >= 5 * next_value THEN 'high'
               WHEN prev_value >= 5 * value AND next_value >= 5 * value THEN 'low' END AS direction
FROM (SELECT *, lag(value) OVER w AS prev_value, lead(value) OVER w AS next_value
      FROM values_by_date
      WINDOW w AS (PARTITION BY area_id, source, series_code ORDER BY period_date))
WHERE value > 0 AND prev_value > 0 AND next_value > 0 AND direction IS NOT NULL
