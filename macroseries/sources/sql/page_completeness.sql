WITH counting AS (
    SELECT * FROM page_documents
    WHERE points IS NOT NULL
    QUALIFY file_id = max(file_id) OVER (PARTITION BY fetch_id, area_id, series_code, page_no)
), readings AS (
    SELECT fetch_id, area_id, series_code, list(page_no) AS seen, sum(len(points)) AS point_count,
           max(CASE WHEN json_type(document, '$[0].pages') LIKE '%BIGINT'
                    THEN (document ->> '$[0].pages')::BIGINT END) AS pages_expected,
           max(CASE WHEN json_type(document, '$[0].total') LIKE '%BIGINT'
                    THEN (document ->> '$[0].total')::BIGINT END) AS points_expected
    FROM counting
    GROUP BY ALL
)
SELECT fetch_id, area_id, series_code, files,
       coalesce(len(seen), 0) AS pages_read,
       coalesce(point_count, 0)::BIGINT AS points_read,
       pages_expected, points_expected,
       list_filter(generate_series(1, coalesce(pages_expected, 1)),
                   lambda page: seen IS NULL OR NOT list_contains(seen, page))[1]
           AS first_missing_page,
       first_missing_page IS NULL AND points_read IS NOT DISTINCT FROM points_expected AS complete
FROM (SELECT fetch_id, area_id, series_code, count(*) AS files FROM indicator_pages GROUP BY ALL)
LEFT JOIN readings USING (fetch_id, area_id, series_code)
