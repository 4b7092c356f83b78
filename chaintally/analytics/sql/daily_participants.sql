-- uses: ledger_entries
WITH dated AS (
    SELECT *, block_timestamp::DATE AS day, min(day) OVER (PARTITION BY address) AS first_day
    FROM ledger_entries
    WHERE epoch(block_timestamp) > 0
)
SELECT day, count(*) FILTER (sent) AS transfer_count,
       sum(amount_tokens) FILTER (sent) AS volume_tokens,
       count(DISTINCT from_address) AS unique_senders, count(DISTINCT to_address) AS unique_receivers,
       count(DISTINCT address) AS active_addresses,
       count(DISTINCT address) FILTER (day = first_day) AS new_addresses
FROM dated
GROUP BY 1
