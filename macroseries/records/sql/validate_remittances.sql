SELECT v.seq, v.area_id, a.* EXCLUDE (seq, area_id, landed_at), v.reject_reason
FROM remittance_verdicts v LEFT JOIN accepted_remittances a ON a.seq = v.seq
