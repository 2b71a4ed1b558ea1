SELECT file_id, area_id,
       count(*) FILTER (fault = 'short') AS short_rows,
       count(*) FILTER (fault = 'year') AS bad_year,
       count(*) FILTER (fault = 'month') AS bad_month,
       count(*) FILTER (fault = 'early') AS early_year,
       count(*) FILTER (fault = 'amount') AS bad_amount,
       count(*) FILTER (fault = 'none') AS accepted,
       accepted - count(DISTINCT period_date) FILTER (fault = 'none') AS repeated_months
FROM remittance_sheets LEFT JOIN sheet_rows USING (file_id, area_id)
GROUP BY file_id, area_id
