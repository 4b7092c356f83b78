-- uses: valid_messages
WITH keyed AS (
    SELECT *, count(msg_key) OVER (PARTITION BY msg_partition, msg_key) AS key_messages
    FROM transfer_messages
),
ordered AS (
    SELECT msg_partition, msg_offset,
           max(block_number) OVER (PARTITION BY msg_partition ORDER BY msg_offset) - block_number
               AS behind
    FROM valid_messages
)
SELECT msg_partition, count(*) AS message_count, count(*) - count(msg_key) AS null_keys,
       count(DISTINCT msg_key) AS distinct_keys, max(key_messages) AS top_key_messages,
       count(*) FILTER (behind > 0) AS out_of_order, coalesce(max(behind), 0) AS max_blocks_behind
FROM keyed LEFT JOIN ordered USING (msg_partition, msg_offset)
GROUP BY 1
