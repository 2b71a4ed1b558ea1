SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY pos)::INT AS row_no, area_id,
       'BSP' AS source, period_date, 'MONTHLY' AS frequency, remittance_usd,
       'ALL' AS country_destination, 'BSP monthly remittances (land-based + sea-based)' AS notes
FROM sheet_rows
WHERE fault = 'none'
