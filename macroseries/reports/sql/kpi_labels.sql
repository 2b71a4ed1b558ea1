SELECT area_id, metric, period_year,
       coalesce(CASE WHEN metric LIKE '%_bn' THEN format('${:,.1f}B', figure)
                     WHEN metric LIKE '%_usd' THEN format('${}{:,}', if(figure < 0, '-', ''),
                                                          round_even(abs(figure), 0)::BIGINT)
                     ELSE if(figure > 0, '+', '') || printf('%.1f%%', figure) END, '—')
           AS value_label,
       CASE WHEN metric LIKE '%_bn'
            THEN coalesce(if(growth > 0, '+', '') || printf('%.1f%%', growth), '—') END
           AS delta_label,
       CASE WHEN growth >= 0 THEN 'up' WHEN growth < 0 THEN 'down' END AS direction
FROM (
    SELECT area_id, period_year,
           unnest(['gdp_usd_bn', 'remittance_usd_bn', 'gdp_per_capita_usd', 'avg_inflation_pct',
                   'remittance_pct_gdp']) AS metric,
           unnest([gdp_usd_bn, remittance_usd_bn, gdp_per_capita_usd, avg_inflation_pct,
                   remittance_pct_gdp])::TEXT::DOUBLE AS figure,
           unnest([gdp_growth_pct, remittance_yoy_pct])::TEXT::DOUBLE AS growth
    FROM overview_table
    WHERE row_no = 1)
