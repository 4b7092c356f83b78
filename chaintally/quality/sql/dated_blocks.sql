SELECT block_number AS block,
       epoch(first(block_timestamp ORDER BY ingested_at DESC, block_timestamp DESC))::BIGINT AS t
FROM raw_transfers
WHERE epoch(block_timestamp) > 0
GROUP BY 1
