-- Each cube with its dimension names, their members, its time labels and its values.
WITH parsed AS (
    SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM stat_cubes
), unwrapped AS (
    SELECT *, coalesce(json_type(document) = 'OBJECT', false) AS readable,
           CASE WHEN len(json_keys(document, '$.dataset')) > 0
                THEN json_extract(document, '$.dataset') ELSE document END AS content
    FROM parsed
), named AS (
    SELECT *, json_extract_string(content, '$.dimension.id[*]') AS names FROM unwrapped
)
SELECT file_id, area_id, country_code, series_code, doc_kind, readable, names,
       json_extract_string(content, '$.value[*]') AS cells,
       list_filter(names, lambda n: regexp_matches(lower(n), 'time|year|month|period'))[1]
           AS time_dimension,
       json_extract(content, '/dimension/' || time_dimension || '/category/label') AS labels,
       list_transform(names, lambda n:
           coalesce(json_keys(content, '/dimension/' || n || '/category/index'), [])) AS members
FROM named
