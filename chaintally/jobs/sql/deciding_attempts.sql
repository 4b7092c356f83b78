-- uses: judged_replies, unpack_node_replies, block_times
WITH without_header AS (
    SELECT request_id, attempt
    FROM unpack_node_replies
    ANTI JOIN block_times ON height =
        try_cast('0x' || regexp_extract(block_number, '^(?:0[xX])?0*([0-9a-fA-F]+)$', 1) AS BIGINT)
    WHERE item_number > 0 AND coalesce(block_timestamp, '') = ''
)
SELECT request_id, attempt, start_block, end_block, fetched_at,
       CASE WHEN outcome <> 'ok' THEN outcome
            WHEN (request_id, attempt) IN (FROM without_header) THEN 'missing_header'
       END AS failure
FROM judged_replies
WHERE attempt <= 3
QUALIFY attempt = coalesce(min(attempt) FILTER (outcome = 'ok') OVER (PARTITION BY request_id),
                           max(attempt) OVER (PARTITION BY request_id))
