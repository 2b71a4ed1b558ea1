SELECT table_name, timezone('UTC', landed_at)::DATE AS landed_day,
       coalesce(reject_reason, 'accepted') AS outcome,
       count(*) AS deliveries, count(DISTINCT seq) AS records, max(seq) AS last_seq
FROM (SELECT 'indicator_records' AS table_name, seq, landed_at, reject_reason
      FROM indicator_records JOIN validate_indicators USING (seq)
      UNION ALL
      SELECT 'remittance_records', seq, landed_at, reject_reason
      FROM remittance_records JOIN validate_remittances USING (seq))
GROUP BY ALL
