SELECT area_id, source, series_code,
       count(*) FILTER (s.id IS NULL) AS inserted,
       count(s.id) FILTER (s.value IS NOT DISTINCT FROM w.value) AS unchanged,
       count(s.id) FILTER (s.value IS NULL AND w.value IS NOT NULL) AS filled,
       count(s.id) FILTER (s.value IS NOT NULL AND w.value IS NULL) AS withdrawn,
       count(s.id) FILTER (s.value != w.value) AS revised,
       max(records) - count(*) AS superseded,
       nullif(max(abs(s.value - w.value)), 0) AS max_revision
FROM latest_per_key w
LEFT JOIN raw_indicators s USING (area_id, source, series_code, period_date)
JOIN (SELECT area_id, source, series_code, count(*) AS records
      FROM accepted_indicators GROUP BY ALL)
     USING (area_id, source, series_code)
GROUP BY ALL
