SELECT m.area_id, year(m.period_date)::INT AS period_year, m.period_date,
       cpi_index, inflation_pct, y.value AS inflation_pct_wb
FROM align_cpi_series m
LEFT JOIN values_by_year y ON y.area_id = m.area_id AND y.period_year = year(m.period_date)
                          AND y.series_code = 'FP.CPI.TOTL.ZG'
