SELECT * FROM gdp_trend WHERE period_year BETWEEN 2005 AND 2024
