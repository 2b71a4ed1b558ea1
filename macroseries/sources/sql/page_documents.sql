-- Each page with its points, which are null if the page is unreadable.
SELECT * EXCLUDE (body),
       CASE WHEN json_type(document, '$[1]') = 'ARRAY'
            THEN json_extract(document, '$[1][*]') END AS points
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM indicator_pages)
