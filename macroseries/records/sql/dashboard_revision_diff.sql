SELECT area_id, period_year, metric, old_value, new_value,
       CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed'
            ELSE 'revised' END AS change_type
FROM (SELECT * FROM economic_dashboard
      UNPIVOT (old_value FOR metric IN (COLUMNS(* EXCLUDE (area_id, period_year)))))
FULL JOIN (SELECT * FROM dashboard_after_records
           UNPIVOT (new_value FOR metric IN (COLUMNS(* EXCLUDE (area_id, period_year)))))
     USING (area_id, period_year, metric)
WHERE old_value IS DISTINCT FROM new_value
