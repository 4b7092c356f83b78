-- uses: valid_messages
SELECT (arrival - 1) // 1000 AS flush_number, event_id,
       arg_max(msg_partition, arrival) AS msg_partition, arg_max(msg_offset, arrival) AS msg_offset,
       first(amount_raw ORDER BY arrival DESC) AS amount_raw, count(*) AS copies
FROM valid_messages
GROUP BY 1, 2
