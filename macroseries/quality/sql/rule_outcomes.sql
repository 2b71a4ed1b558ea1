-- One row per rule and checked cell, saying whether the cell offends.
SELECT *, 'not_null' AS rule, cell IS NULL AS offends FROM checked_cells
UNION ALL
SELECT *, 'accepted_values', cell NOT IN ('gdp', 'cpi', 'employment', 'other')
FROM checked_cells
WHERE column_name = 'indicator_type'
UNION ALL
SELECT *, 'unique', count(cell) OVER (PARTITION BY table_name, area_id, cell) > 1
FROM checked_cells
WHERE column_name = if(table_name = 'cpi_trend', 'period_date', 'period_year')
