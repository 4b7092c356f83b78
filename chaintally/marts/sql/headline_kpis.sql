SELECT coalesce(sum(amount_raw * 0.000001), 0) AS total_volume, count(*) AS total_transfers,
       count(DISTINCT from_address) AS unique_senders,
       total_volume::DOUBLE / nullif(total_transfers, 0) AS avg_transfer_size
FROM raw_transfers
