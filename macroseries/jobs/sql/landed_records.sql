-- The accepted records of all landed files.
SELECT *, if(series_code IS NULL, 'raw_remittances', 'raw_indicators') AS table_name,
       coalesce(series_code, country_destination) AS item
FROM (SELECT * FROM read_jsonstat_series
      UNION ALL BY NAME SELECT * FROM points_to_indicators
      UNION ALL BY NAME SELECT * FROM merge_remittance_measures
      UNION ALL BY NAME SELECT *, row_no AS pos FROM read_monthly_csv)
