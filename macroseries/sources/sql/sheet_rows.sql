-- Every row of every sheet, with its first three cells and the first fault that it has.
WITH split_lines AS (
    SELECT file_id, area_id,
           regexp_extract_all(regexp_replace(body, '^\x{FEFF}', ''),
                              '(?:"[^"]*"|[^\r\n])+') AS lines
    FROM remittance_sheets
), split_cells AS (
    SELECT file_id, area_id, pos,
           list_transform(regexp_extract_all(',' || line, ',((?:"[^"]*")*[^,]*)', 1),
                          lambda c: replace(regexp_replace(c, '(?s)^"(.*)"$', '\1'), '""', '"'))
               AS cells
    FROM (SELECT file_id, area_id, unnest(lines) AS line,
                 generate_subscripts(lines, 1)::INT - 1 AS pos
          FROM split_lines)
), texts AS (
    SELECT file_id, area_id, pos,
           cells[1] AS year_text, cells[2] AS month_text, cells[3] AS value_text,
           stripped(year_text) AS y, lower(stripped(month_text)) AS m,
           translate(value_text, ', ', '') AS amount
    FROM split_cells
), typed AS (
    SELECT * EXCLUDE (y, m, amount),
           CASE WHEN y SIMILAR TO '\d+' AND try_cast(y AS INT) BETWEEN 1 AND 9999
                THEN try_cast(y AS INT) END AS year_no,
           CASE WHEN m SIMILAR TO '\d+' AND try_cast(m AS INT) BETWEEN 1 AND 12
                THEN try_cast(m AS INT)
                ELSE month(try_strptime(m, ['%B', '%b'])) END AS month_no,
           (number(amount, 20, 8) * 1000000)::DECIMAL(20,2) AS remittance_usd
    FROM texts
)
SELECT *, make_date(year_no, month_no, 1) AS period_date,
       CASE WHEN value_text IS NULL THEN 'short'
            WHEN year_no IS NULL THEN 'year'
            WHEN month_no IS NULL THEN 'month'
            WHEN year_no < 2000 THEN 'early'
            WHEN remittance_usd IS NULL THEN 'amount'
            ELSE 'none' END AS fault
FROM typed
