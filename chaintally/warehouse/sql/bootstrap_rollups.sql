SELECT grain, date_trunc(grain, block_timestamp) AS bucket_start, count(*) AS transfer_count,
       sum(amount_raw) AS volume_raw, count(DISTINCT from_address) AS unique_senders,
       CASE WHEN grain = 'day' THEN sum(amount_raw)::DOUBLE / count(*) END AS avg_amount_raw
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM raw_transfers)
GROUP BY 1, 2
