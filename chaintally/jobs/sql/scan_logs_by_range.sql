-- uses: numbered_logs, answered_polls
WITH logs AS (
    SELECT *, min(height) OVER () AS first_block, (SELECT max(head) FROM answered_polls) AS head
    FROM numbered_logs
)
SELECT first_block + (height - first_block) // 2000 * 2000 AS start_block,
       start_block + least(1999, head - start_block) AS end_block,
       tx_hash, log_index, block_number, block_timestamp, topics, log_data
FROM logs
WHERE height <= head AND lower(address) = '0x70c3e5a1b94d2f6088ac51de7b3f90c4d2a6e817'
  AND lower(topics[1]) = '0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef'
