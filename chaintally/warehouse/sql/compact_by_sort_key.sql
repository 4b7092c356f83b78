SELECT *, amount_raw * 0.000001 AS amount_tokens,
       count(*) OVER (PARTITION BY from_address, block_timestamp, event_id) AS versions
FROM raw_transfers
QUALIFY row_number() OVER (
    PARTITION BY from_address, block_timestamp, event_id
    ORDER BY ingested_at DESC, tx_hash DESC, log_index DESC, block_number DESC,
             to_address DESC, amount_raw DESC
) = 1
