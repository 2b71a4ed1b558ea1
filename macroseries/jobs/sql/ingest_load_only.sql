SELECT table_name, source, sum(landed)::BIGINT AS batch_rows,
       count(*) FILTER (kept = 0) AS inserted,
       count(*) FILTER (kept > 0 AND landed > 0) AS updated, count(*) AS total_rows
FROM (SELECT table_name, source, count(loaded_at) AS kept, count(*) - kept AS landed
      FROM (SELECT * FROM stored_figures UNION ALL BY NAME SELECT * FROM landed_records)
      GROUP BY table_name, area_id, source, item, period_date)
GROUP BY ALL
