WITH loaded_indicators AS (
    SELECT m.*, s.id, m.item AS series_code, '' AS series_name, '' AS unit, '' AS country_code
    FROM resume_interrupted_ingest m
    LEFT JOIN raw_indicators s ON s.area_id = m.area_id AND s.source = m.source
                              AND s.series_code = m.item AND s.period_date = m.period_date
    WHERE table_name = 'raw_indicators'
), loaded_remittances AS (
    SELECT m.*, m.item AS country_destination, s.ofw_count
    FROM resume_interrupted_ingest m
    LEFT JOIN raw_remittances s ON s.area_id = m.area_id AND s.source = m.source
                               AND s.country_destination = m.item
                               AND s.period_date = m.period_date AND s.loaded_at = m.loaded_at
    WHERE table_name = 'raw_remittances'
)
SELECT * FROM rebuilt(economic_dashboard, FROM loaded_indicators, FROM loaded_remittances)
