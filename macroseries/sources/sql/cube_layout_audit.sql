SELECT file_id, area_id, series_code, time_dimension,
       CASE WHEN readable THEN len(cells)::INT END AS value_count,
       CASE WHEN NOT readable THEN 'unreadable'
            WHEN time_dimension IS NULL THEN 'no_time'
            WHEN coalesce(len(json_keys(labels)), 0) = 0 THEN 'no_labels'
            WHEN value_count != list_product(sizes) THEN 'wrong_length'
            WHEN list_max(sizes[list_position(names, time_dimension) + 1:]) > 1
                THEN 'time_not_last'
            ELSE 'ok' END AS verdict
FROM (SELECT *, list_transform(members, lambda codes: len(codes)) AS sizes FROM cube_documents)
WHERE doc_kind = 'data'
