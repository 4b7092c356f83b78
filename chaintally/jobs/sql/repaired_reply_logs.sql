-- uses: unpack_node_replies, block_times
SELECT logs.* REPLACE (coalesce(nullif(block_timestamp, ''), hex(header_seconds)) AS block_timestamp)
FROM (SELECT *, try_cast('0x' || regexp_extract(block_number, '^(?:0[xX])?0*([0-9a-fA-F]+)$', 1)
          AS BIGINT) AS height FROM unpack_node_replies WHERE item_number > 0) logs
LEFT JOIN block_times ON block_times.height = logs.height
