WITH counted AS (
    SELECT DISTINCT lower(from_address) AS sender, event_id, block_timestamp AS t, amount_raw
    FROM raw_transfers
    WHERE amount_raw <> 0 AND epoch(block_timestamp) > 0
),
paused AS (
    SELECT *, epoch(t) - epoch(lag(t) OVER (PARTITION BY sender ORDER BY t)) AS pause FROM counted
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY sender ORDER BY t) AS session
    FROM paused
)
SELECT sender, min(t) AS first_at, max(t) AS last_at, count(*) AS transfer_count,
       sum(amount_raw * 0.000001) AS volume_tokens
FROM numbered
GROUP BY sender, session
