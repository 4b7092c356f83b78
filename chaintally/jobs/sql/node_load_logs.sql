-- uses: deciding_attempts, unpack_node_replies, block_times
SELECT tx_hash, log_index, block_number, topics, log_data, fetched_at, NULL AS block_hash,
       coalesce(nullif(block_timestamp, ''), hex(header_seconds)) AS block_timestamp
FROM deciding_attempts
JOIN unpack_node_replies USING (request_id, attempt)
LEFT JOIN block_times ON height =
    try_cast('0x' || regexp_extract(block_number, '^(?:0[xX])?0*([0-9a-fA-F]+)$', 1) AS BIGINT)
WHERE failure IS NULL AND item_number > 0
