SELECT * FROM (
    SELECT file_id, dimension_pos, generate_subscripts(codes, 1)::INT - 1 AS member_pos,
           area_id, series_code, dimension_name, unnest(codes) AS member_code
    FROM (SELECT *, unnest(names) AS dimension_name, unnest(members) AS codes,
                 generate_subscripts(names, 1)::INT - 1 AS dimension_pos
          FROM cube_documents
          WHERE doc_kind = 'metadata'))
WHERE member_pos = 0 OR NOT regexp_matches(lower(dimension_name), 'geo|location')
