-- uses: valid_messages, backfill_from_node, backfill_from_indexer
SELECT 'history' AS feed, * FROM raw_transfers
UNION ALL SELECT 'node', * FROM backfill_from_node
UNION ALL SELECT 'indexer', * FROM backfill_from_indexer
UNION ALL BY NAME SELECT 'topic' AS feed, * FROM valid_messages
