-- Every point, with its texts and what they are read as.
SELECT *,
       number(value_text, 20, 6) AS value,
       CASE WHEN value_text IS NULL THEN 'missing'
            WHEN value IS NOT NULL THEN 'ok'
            WHEN is_numeric(value_text) THEN 'invalid'
            ELSE 'unreadable' END AS value_status,
       CASE WHEN stripped(date_text) SIMILAR TO '\d{4}'
            THEN try_cast(stripped(date_text) AS INT) END AS point_year
FROM (
    SELECT file_id, pos, area_id, series_code, country_code,
           point ->> '$.date' AS date_text, point ->> '$.value' AS value_text
    FROM (SELECT *, unnest(points) AS point, generate_subscripts(points, 1)::INT - 1 AS pos
          FROM page_documents))
