SELECT seq, period(written) AS period_date,
       CASE WHEN period_date IS NULL THEN 'unreadable'
            WHEN stripped(written) SIMILAR TO '\d+' THEN 'year'
            WHEN written ILIKE '%q%' THEN 'quarter'
            WHEN written LIKE '%-%-%' THEN 'day'
            ELSE 'month' END AS period_form
FROM (SELECT DISTINCT seq, period_date AS written FROM indicator_records)
