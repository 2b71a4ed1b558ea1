SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY period_year DESC)::INT AS row_no
FROM economic_dashboard
WHERE period_year BETWEEN 2005 AND 2024
QUALIFY row_no <= 2
