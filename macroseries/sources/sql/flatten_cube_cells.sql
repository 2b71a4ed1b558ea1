WITH fitting AS (
    SELECT *, list_transform(members, lambda codes: len(codes)) AS sizes
    FROM cube_documents
    WHERE doc_kind = 'data' AND len(names) > 0 AND list_product(sizes) = len(cells)
), axes AS (
    SELECT file_id, axis, sizes[axis] AS size,
           axis = list_position(names, time_dimension) AS is_time,
           coalesce(list_product(sizes[axis + 1:]), 1)::BIGINT AS stride,
           members[axis] AS codes, labels
    FROM (SELECT *, generate_subscripts(names, 1) AS axis FROM fitting)
), axis_members AS (
    SELECT file_id, axis, place, code,
           CASE WHEN is_time THEN json_extract_string(labels, '/' || code) END AS label
    FROM (SELECT *, unnest(codes) AS code, generate_subscripts(codes, 1) - 1 AS place FROM axes)
), located AS (
    SELECT file_id, pos, area_id, series_code, cell, axis, pos // stride % size AS place
    FROM (SELECT file_id, area_id, series_code, unnest(cells) AS cell,
                 generate_subscripts(cells, 1)::INT - 1 AS pos
          FROM fitting)
    JOIN axes USING (file_id)
)
SELECT file_id, pos, area_id, series_code, string_agg(code, '|' ORDER BY axis) AS member_codes,
       period(max(label)) AS period_date, number(cell, 20, 6) AS value
FROM located JOIN axis_members USING (file_id, axis, place)
GROUP BY file_id, pos, area_id, series_code, cell
