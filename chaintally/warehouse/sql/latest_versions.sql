SELECT *
FROM raw_transfers
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY ingested_at DESC, tx_hash DESC, log_index DESC, block_number DESC,
             block_timestamp DESC, from_address DESC, to_address DESC, amount_raw DESC
) = 1
