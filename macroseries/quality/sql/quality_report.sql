-- Lists only the rules of tables that have rows.
SELECT table_name, column_name, rule,
       CASE rule WHEN 'not_null' THEN count(*) FILTER (offends)
                 WHEN 'unique' THEN count(DISTINCT (area_id, cell)) FILTER (offends)
                 ELSE count(DISTINCT cell) FILTER (offends) END AS failures,
       failures = 0 AS passed
FROM rule_outcomes
GROUP BY table_name, column_name, rule
