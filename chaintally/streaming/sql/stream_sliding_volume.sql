WITH counted AS (
    SELECT DISTINCT event_id, epoch(block_timestamp)::BIGINT AS t, amount_raw * 0.000001 AS tokens
    FROM raw_transfers
    WHERE epoch(block_timestamp) > 0
)
SELECT to_timestamp((t // 900 - lead) * 900) AS window_start, count(*) AS transfer_count,
       sum(tokens) AS volume_tokens, max(tokens) AS largest_tokens
FROM (SELECT *, unnest([0, 1, 2, 3]) AS lead FROM counted)
GROUP BY 1
