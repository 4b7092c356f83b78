-- uses: ledger_entries
WITH days AS (
    SELECT block_timestamp::DATE AS day,
           count(*) FILTER (sent) AS mint_count, count(*) FILTER (NOT sent) AS burn_count,
           coalesce(sum(amount_tokens) FILTER (sent), 0) AS minted_tokens,
           coalesce(sum(amount_tokens) FILTER (NOT sent), 0) AS burned_tokens
    FROM ledger_entries
    WHERE amount_raw <> 0 AND address = '0x' || repeat('0', 40)
    GROUP BY 1
)
SELECT *, sum(minted_tokens - burned_tokens) OVER (ORDER BY day) AS supply_change FROM days
