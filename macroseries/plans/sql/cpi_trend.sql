SELECT area_id, period_date, period_year, month(period_date)::INT AS period_month,
       cpi_index, inflation_pct, inflation_pct_wb,
       strftime(period_date, '%Y-%m') AS period_label,
       earlier AS prev_cpi_index,
       cpi_index - earlier AS cpi_mom_change,
       percent(cpi_index - earlier, earlier) AS cpi_mom_pct
FROM (SELECT *, lag(cpi_index) OVER (PARTITION BY area_id ORDER BY period_date) AS earlier
      FROM attach_annual_to_monthly)
