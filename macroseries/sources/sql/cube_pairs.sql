-- Each data cube's time labels beside its leading values.
SELECT file_id, (place - 1)::INT AS pos, area_id, country_code, series_code,
       texts[place] AS label, cells[place] AS cell
FROM (SELECT *, unnest(generate_series(1, least(len(texts), len(cells)))) AS place
      FROM (SELECT *, json_extract_string(labels, '$.*') AS texts
            FROM cube_documents
            WHERE doc_kind = 'data' AND labels IS NOT NULL))
