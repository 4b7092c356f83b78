-- uses: judged_logs
SELECT sha256(tx_hash || ':' || numbers[1]) AS event_id, tx_hash, numbers[1] AS log_index,
       numbers[2] AS block_number, to_timestamp(numbers[3]) AS block_timestamp,
       '0x' || lower(right(topics[2], 40)) AS from_address,
       '0x' || lower(right(topics[3], 40)) AS to_address,
       amount_raw, date_trunc('second', fetched_at) AS ingested_at, block_hash
FROM judged_logs
WHERE reason IS NULL
