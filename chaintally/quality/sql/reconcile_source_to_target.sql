-- uses: judged_replies, unpack_node_replies
WITH requests AS (
    SELECT request_id, attempt, start_block, end_block
    FROM judged_replies
    WHERE outcome = 'ok'
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt) = 1
),
mentions AS (
    SELECT request_id, true AS at_source, lower(tx_hash) AS tx,
           try_cast('0x' || regexp_extract(log_index, '^(?:0[xX])?0*([0-9a-fA-F]{1,8})$', 1)
               AS BIGINT) AS log_number
    FROM requests JOIN unpack_node_replies USING (request_id, attempt)
    WHERE tx IS NOT NULL AND log_number IS NOT NULL
    UNION ALL
    SELECT request_id, false, lower(tx_hash), log_index
    FROM requests JOIN raw_transfers ON block_number BETWEEN start_block AND end_block
),
events AS (
    SELECT request_id, bool_or(at_source) AS reported, bool_or(NOT at_source) AS landed
    FROM mentions
    GROUP BY request_id, tx, log_number
)
SELECT request_id, start_block, end_block,
       count(*) FILTER (reported) AS source_events, count(*) FILTER (landed) AS target_events,
       count(*) FILTER (NOT landed) AS missing_events, count(*) FILTER (NOT reported) AS extra_events,
       missing_events + extra_events = 0 AS reconciled
FROM requests LEFT JOIN events USING (request_id)
GROUP BY 1, 2, 3
