SELECT seq, area_id, source, upper(stripped(series_code)) AS series_code, series_name,
       typed_period AS period_date, frequency, typed_value AS value, coalesce(unit, '') AS unit,
       coalesce(country_code, 'PH') AS country_code, notes, landed_at
FROM indicator_verdicts
WHERE reject_reason IS NULL
