SELECT v.seq, v.area_id, a.* EXCLUDE (seq, area_id, landed_at), v.reject_reason
FROM indicator_verdicts v LEFT JOIN accepted_indicators a ON a.seq = v.seq
