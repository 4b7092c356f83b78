WITH windows AS (
    SELECT unnest([1, 24, 168, 336]) AS window_hours, max(polled_at) AS now FROM chain_heads
)
SELECT window_hours, coalesce(sum(amount_raw * 0.000001), 0) AS total_volume,
       count(event_id) AS total_transfers, count(DISTINCT from_address) AS unique_senders
FROM windows
LEFT JOIN raw_transfers ON block_timestamp >= now - to_hours(window_hours) AND block_timestamp < now
WHERE now IS NOT NULL
GROUP BY 1
