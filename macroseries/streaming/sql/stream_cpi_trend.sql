WITH loaded_indicators AS (
    SELECT m.*, id
    FROM ingest_stat_cubes m
    LEFT JOIN raw_indicators USING (area_id, source, series_code, period_date)
)
SELECT * FROM rebuilt(cpi_trend, FROM loaded_indicators, FROM raw_remittances)
