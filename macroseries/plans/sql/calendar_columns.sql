SELECT id, period_date, period_year, period_month, period_quarter, period_label
FROM stg_ofw_remittances
