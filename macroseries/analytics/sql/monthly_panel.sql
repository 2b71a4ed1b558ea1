SELECT m.*, g.period_year AS gdp_year, g.value AS gdp_usd,
       u.period_year AS unemployment_year, u.value AS unemployment_pct
FROM (SELECT * FROM prices_by_month FULL JOIN amounts_by_month USING (area_id, month_start)) m
ASOF LEFT JOIN (SELECT * FROM values_by_year WHERE series_code = 'NY.GDP.MKTP.CD') g
            ON g.area_id = m.area_id AND g.period_year < year(m.month_start)
ASOF LEFT JOIN (SELECT * FROM values_by_year WHERE series_code = 'SL.UEM.TOTL.ZS') u
            ON u.area_id = m.area_id AND u.period_year < year(m.month_start)
