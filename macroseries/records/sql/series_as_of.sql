WITH facts AS (
    SELECT area_id, source, series_code, period_date, value, seq, landed_at AS known_at
    FROM accepted_indicators
    UNION ALL
    SELECT area_id, source, series_code, period_date, value, NULL, loaded_at FROM raw_indicators
), known AS (
    SELECT *
    FROM (SELECT *, make_date(2026, unnest([3, 4, 5, 6]), 1) AS as_of FROM facts)
    WHERE timezone('UTC', known_at) < as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, area_id, source, series_code, period_date
                               ORDER BY seq DESC NULLS LAST) = 1
)
SELECT as_of, area_id, source, series_code, max(period_date) AS latest_period,
       arg_max(value, period_date) AS latest_value, count(*) AS periods_known
FROM known
WHERE value IS NOT NULL
GROUP BY ALL
