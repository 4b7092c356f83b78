SELECT block_timestamp::DATE AS day, count(*) AS transfer_count, sum(amount_raw) AS volume_raw,
       count(DISTINCT from_address) AS unique_senders,
       volume_raw::DOUBLE / transfer_count AS avg_amount_raw
FROM raw_transfers
GROUP BY 1
