SELECT area_id, source, series_code, grain,
       date_trunc(if(grain = 'ANNUAL', 'year', 'quarter'), month_start)::DATE AS period_start,
       count(*)::INT AS months_present, ratio(sum(value), count(*), 2) AS mean_value,
       arg_max(value, month_start) AS end_value
FROM (SELECT *, unnest(['QUARTERLY', 'ANNUAL']) AS grain FROM values_by_month)
GROUP BY area_id, source, series_code, grain, period_start
