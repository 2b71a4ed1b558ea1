SELECT * REPLACE (
    upper(trim(series_code, ' ')) AS series_code,
    trim(series_name, ' ') AS series_name,
    nullif(trim(unit, ' '), '') AS unit,
    coalesce(nullif(trim(country_code, ' '), ''), 'PH') AS country_code)
FROM raw_indicators
WHERE value IS NOT NULL
