-- uses: decode_transfer_logs, valid_messages, backfill_from_node, backfill_from_indexer
SELECT * FROM main.raw_transfers
UNION ALL SELECT * EXCLUDE (appended_at, msg_partition, msg_offset, arrival) FROM valid_messages
UNION ALL SELECT * FROM decode_transfer_logs
UNION ALL SELECT * FROM backfill_from_node
UNION ALL SELECT * FROM backfill_from_indexer
