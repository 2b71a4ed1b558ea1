SELECT file_id, area_id, series_code,
       to_json({
           'query': list_transform(names, lambda n, place: {
               'code': n,
               'selection': {
                   'filter': 'item',
                   'values': if(regexp_matches(lower(n), 'geo|location'),
                                members[place][:1], members[place])}}),
           'response': {'format': 'json-stat'}})::TEXT AS request_body
FROM cube_documents
WHERE doc_kind = 'metadata' AND len(names) > 0
