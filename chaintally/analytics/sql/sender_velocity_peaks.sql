-- uses: fct_transfers
WITH windows AS (
    SELECT from_address AS sender, block_timestamp, count(*) OVER last_hour AS n,
           sum(amount_tokens) OVER last_hour AS tokens
    FROM fct_transfers
    WHERE epoch(block_timestamp) > 0
    WINDOW last_hour AS (
        PARTITION BY from_address ORDER BY epoch(block_timestamp) RANGE 3599 PRECEDING
    )
)
SELECT sender, max(n) AS peak_count,
       first(block_timestamp ORDER BY n DESC, block_timestamp) AS peak_count_at,
       max(tokens) AS peak_tokens
FROM windows
GROUP BY 1
