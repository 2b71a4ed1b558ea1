SELECT area_id, period_year, period_date, gdp_usd,
       ratio(gdp_usd, 1000000000, 3) AS gdp_usd_bn,
       gdp_growth_pct, gdp_per_capita_usd,
       earlier AS prev_gdp_usd,
       gdp_usd - earlier AS gdp_yoy_change_usd,
       percent(gdp_usd - earlier, earlier) AS gdp_yoy_pct_computed
FROM (SELECT *, lag(gdp_usd) OVER (PARTITION BY area_id ORDER BY period_year) AS earlier
      FROM align_gdp_series)
