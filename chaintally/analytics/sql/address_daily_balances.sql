-- uses: ledger_entries
WITH days AS (
    SELECT address, block_timestamp::DATE AS day,
           coalesce(sum(amount_tokens) FILTER (NOT sent), 0) AS inflow_tokens,
           coalesce(sum(amount_tokens) FILTER (sent), 0) AS outflow_tokens
    FROM ledger_entries
    WHERE amount_raw <> 0
    GROUP BY 1, 2
)
SELECT *, sum(inflow_tokens - outflow_tokens) OVER (PARTITION BY address ORDER BY day) AS balance_tokens
FROM days
