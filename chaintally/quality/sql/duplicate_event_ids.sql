SELECT event_id, count(*) AS row_count,
       count(DISTINCT (tx_hash, log_index, block_number, block_timestamp, lower(from_address),
                       lower(to_address), amount_raw)) AS variants,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM raw_transfers
WHERE amount_raw <> 0
GROUP BY 1
HAVING count(*) > 1
