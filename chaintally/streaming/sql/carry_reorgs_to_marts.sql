-- uses: reorg_corrected_transfers, contract_logs as fetched_logs, decoded_logs
WITH judged AS (
    SELECT logs.* REPLACE (checked.block_hash AS block_hash), finality
    FROM decoded_logs logs
    JOIN reorg_corrected_transfers checked
        ON logs.event_id = checked.event_id AND logs.block_number = checked.block_number
        AND lower(logs.block_hash) IS NOT DISTINCT FROM checked.block_hash
    WHERE finality <> 'orphaned'
),
facts AS (
    FROM judged QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY ingested_at DESC, tx_hash DESC, log_index DESC, block_number DESC,
            block_timestamp DESC, from_address DESC, to_address DESC, amount_raw DESC,
            block_hash DESC NULLS LAST) = 1
)
SELECT block_timestamp::DATE AS day, count(*) AS transfer_count,
       sum(amount_raw) * 0.000001 AS volume_tokens, count(DISTINCT from_address) AS unique_senders,
       count(DISTINCT to_address) AS unique_receivers,
       count(*) FILTER (finality = 'final') AS final_count,
       count(*) FILTER (finality = 'pending') AS pending_count,
       count(*) FILTER (finality = 'unverified') AS unverified_count
FROM facts
GROUP BY 1
