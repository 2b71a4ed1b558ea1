SELECT *,
       year(period_date)::INT AS period_year,
       month(period_date)::INT AS period_month,
       quarter(period_date)::INT AS period_quarter,
       CASE WHEN contains(series_code, 'GDP') THEN 'gdp'
            WHEN contains(series_code, 'CPI') THEN 'cpi'
            WHEN contains(series_code, 'UNEM') OR series_code = 'SL.UEM.TOTL.ZS' THEN 'employment'
            ELSE 'other' END AS indicator_type
FROM clean_indicators
