SELECT area_id, count(*) AS years_compared, count(*) FILTER (size > 0.1) AS years_off,
       ratio(sum(size), count(*), 4) AS mean_abs_gap,
       first(period_year ORDER BY size DESC, period_year) AS worst_year,
       first(gap ORDER BY size DESC, period_year) AS worst_gap
FROM (SELECT *, remittance_pct_gdp - remit_to_gdp_pct_computed AS gap, abs(gap) AS size
      FROM economic_dashboard)
WHERE gap IS NOT NULL
GROUP BY area_id
