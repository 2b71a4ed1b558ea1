SELECT table_name, area_id, source, item, frequency,
       date_trunc(CASE frequency WHEN 'ANNUAL' THEN 'year' WHEN 'QUARTERLY' THEN 'quarter'
                                 ELSE 'month' END, period_date)::DATE AS period_start,
       count(*) AS row_count,
       count(DISTINCT (value, remittance_usd, remittance_pct_gdp)) > 1 AS conflicting,
       first(id ORDER BY period_date, loaded_at DESC, id DESC) AS winning_id
FROM (SELECT 'raw_indicators' AS table_name, series_code AS item, * FROM clean_indicators
      UNION ALL BY NAME
      SELECT 'raw_remittances' AS table_name, country_destination AS item, * FROM clean_remittances)
GROUP BY ALL
HAVING row_count > 1
