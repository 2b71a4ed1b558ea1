SELECT area_id, period_year,
       max(period_date) FILTER (series_code = 'NY.GDP.MKTP.CD') AS period_date,
       max(value) FILTER (series_code = 'NY.GDP.MKTP.CD') AS gdp_usd,
       max(value) FILTER (series_code = 'NY.GDP.MKTP.KD.ZG') AS gdp_growth_pct,
       max(value) FILTER (series_code = 'NY.GDP.PCAP.CD') AS gdp_per_capita_usd
FROM values_by_year
GROUP BY ALL
HAVING gdp_usd IS NOT NULL
