WITH broken(event_id, rule_name) AS (
    SELECT event_id, 'id_mismatch' FROM raw_transfers
    WHERE event_id <> sha256(tx_hash || ':' || log_index)
    UNION ALL
    SELECT event_id, 'split_identity' FROM raw_transfers this
    WHERE EXISTS (
        FROM raw_transfers other
        WHERE lower(other.tx_hash) = lower(this.tx_hash) AND other.log_index = this.log_index
          AND other.event_id <> this.event_id
    )
    UNION ALL
    SELECT event_id, 'malformed_address' FROM raw_transfers
    WHERE from_address !~ '0x[0-9a-fA-F]{40}' OR to_address !~ '0x[0-9a-fA-F]{40}'
    UNION ALL
    SELECT event_id, 'undated' FROM raw_transfers WHERE epoch(block_timestamp) <= 0
    UNION ALL
    SELECT event_id, 'ingested_before_event' FROM raw_transfers WHERE ingested_at < block_timestamp
)
SELECT event_id, rule_name, count(*) AS row_count FROM broken GROUP BY 1, 2
