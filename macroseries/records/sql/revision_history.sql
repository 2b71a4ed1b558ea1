WITH entries AS (
    SELECT area_id, source, series_code, period_date, value, seq FROM accepted_indicators
    UNION ALL
    SELECT area_id, source, series_code, period_date, value, NULL
    FROM raw_indicators
    SEMI JOIN accepted_indicators USING (area_id, source, series_code, period_date)
), starts AS (
    SELECT * FROM entries
    WINDOW w AS (PARTITION BY area_id, source, series_code, period_date ORDER BY seq NULLS FIRST)
    QUALIFY row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w
)
SELECT area_id, source, series_code, period_date, row_number() OVER w::INT AS version_no, value,
       seq AS from_seq, lead(seq) OVER w AS to_seq
FROM starts
WINDOW w AS (PARTITION BY area_id, source, series_code, period_date ORDER BY seq NULLS FIRST)
