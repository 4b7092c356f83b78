SELECT *, CASE WHEN json_valid(body) THEN body END AS document,
       CASE WHEN http_status IS NULL THEN 'no_reply'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN list_contains(json_keys(document), 'error') THEN 'rpc_error'
            WHEN json_type(document, '$.result') IS DISTINCT FROM 'ARRAY' THEN 'bad_result'
            ELSE 'ok' END AS outcome,
       CASE WHEN outcome = 'ok' THEN json_extract(document, '$.result[*]') ELSE [] END AS items
FROM rpc_responses
