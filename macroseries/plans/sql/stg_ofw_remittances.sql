SELECT *,
       year(period_date)::INT AS period_year,
       month(period_date)::INT AS period_month,
       quarter(period_date)::INT AS period_quarter,
       ratio(remittance_usd, 1000000000, 3) AS remittance_usd_bn,
       strftime(period_date, '%Y-%m') AS period_label
FROM clean_remittances
