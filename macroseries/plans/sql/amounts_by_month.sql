-- The central bank's total per area and calendar month.
SELECT area_id, date_trunc('month', period_date)::DATE AS month_start, remittance_usd
FROM clean_remittances
WHERE source = 'BSP' AND frequency = 'MONTHLY' AND country_destination = 'ALL'
  AND remittance_usd IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY area_id, month_start
                           ORDER BY period_date, loaded_at DESC, id DESC) = 1
