SELECT *
FROM rebuilt(economic_dashboard, FROM indicators_after_records, FROM remittances_after_records)
