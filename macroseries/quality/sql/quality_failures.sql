SELECT table_name, column_name, rule, area_id, period_year, count(*) AS failing_rows
FROM rule_outcomes
WHERE offends
GROUP BY ALL
