WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document,
           CASE WHEN json_exists(document, '$.data') THEN document -> 'data' ELSE document END
               AS content,
           ['null', 'false', '0', '0.0', '""', '[]', '{}'] AS blanks
    FROM indexer_pages
)
SELECT scan_id, page_number, fetched_at,
       CASE WHEN (http_status < 400 AND json_type(content) = 'OBJECT') IS NOT TRUE THEN 'aborted'
            WHEN coalesce((document -> 'error')::VARCHAR, 'null') NOT IN blanks THEN 'aborted'
            WHEN coalesce((content -> 'items')::VARCHAR, 'null') IN blanks THEN 'empty_page'
            WHEN json_type(content, '$.items') <> 'ARRAY' THEN 'aborted'
            WHEN (content -> '$.pagination.has_more')::VARCHAR = 'false' THEN 'last_page'
       END AS ending,
       CASE WHEN ending = 'aborted' THEN [] ELSE json_extract(content, '$.items[*]') END AS items
FROM parsed
