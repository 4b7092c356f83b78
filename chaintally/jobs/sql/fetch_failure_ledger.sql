-- uses: deciding_attempts, walk_indexer_pages
WITH replies AS (
    SELECT 'node' AS source, request_id AS unit_id, attempt AS reply_number, d.start_block,
           d.end_block, d.fetched_at AS failed_at, http_status, failure, body
    FROM deciding_attempts d JOIN rpc_responses USING (request_id, attempt)
    WHERE failure IS NOT NULL
    UNION ALL
    SELECT 'indexer', scan_id, end_page, start_block, end_block, fetched_at,
           if(page_number = end_page, http_status, NULL),
           if(page_number = end_page, NULL, 'missing_page'), body
    FROM walk_indexer_pages JOIN indexer_pages USING (scan_id)
    WHERE ending = 'aborted'
    QUALIFY row_number() OVER (
        PARTITION BY scan_id ORDER BY page_number = end_page DESC, page_number DESC) = 1
),
judged AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document,
           CASE WHEN failure IS NOT NULL THEN failure
                WHEN http_status IS NULL THEN 'no_reply'
                WHEN http_status >= 400 THEN 'http_error'
                WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                WHEN (document -> 'error')::VARCHAR NOT IN ('null', 'false', '0', '0.0', '""', '[]', '{}')
                    THEN 'api_error'
                ELSE 'bad_result' END AS reason,
           CASE reason WHEN 'rpc_error' THEN document -> '$.error.message'
                       WHEN 'api_error' THEN document -> '$.error_message' END AS message
    FROM replies
)
SELECT * EXCLUDE (failure, body, document, message),
       CASE WHEN reason = 'http_error' THEN left(body, 500)
            WHEN json_type(message) = 'VARCHAR' THEN message ->> '$' END AS detail
FROM judged
