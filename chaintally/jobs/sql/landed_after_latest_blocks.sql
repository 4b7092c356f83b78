-- uses: decode_transfer_logs, answered_polls, valid_messages
SELECT * FROM main.raw_transfers
UNION ALL
SELECT * EXCLUDE (appended_at, msg_partition, msg_offset, arrival) FROM valid_messages
UNION ALL
SELECT * FROM decode_transfer_logs
WHERE (SELECT max(head) FROM answered_polls) - block_number BETWEEN 1 AND 5
