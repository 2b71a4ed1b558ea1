SELECT *, area_id IN (
    SELECT area_id
    FROM (SELECT area_id, landed_at FROM accepted_indicators
          UNION ALL SELECT area_id, landed_at FROM accepted_remittances)
    WHERE timezone('UTC', landed_at)::DATE = (
        SELECT timezone('UTC', max(landed_at))::DATE
        FROM (SELECT landed_at FROM indicator_records
              UNION ALL SELECT landed_at FROM remittance_records))) AS refreshed
FROM dashboard_after_records
