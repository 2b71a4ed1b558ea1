SELECT * FROM economic_dashboard WHERE period_year BETWEEN 2005 AND 2024
