SELECT polled_at, count(event_id) AS recent_rows, count(event_id) > 0 AS is_fresh
FROM chain_heads
LEFT JOIN raw_transfers ON ingested_at <= polled_at + INTERVAL 600 SECOND
                       AND block_timestamp >= polled_at - INTERVAL 2 HOUR
GROUP BY 1
