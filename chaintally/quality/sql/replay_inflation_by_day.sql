-- uses: fct_daily_summary
WITH landed AS (
    SELECT block_timestamp::DATE AS day, count(*) AS landed_rows,
           sum(amount_raw * 0.000001) AS landed_tokens
    FROM raw_transfers
    GROUP BY 1
)
SELECT landed.*, coalesce(transfer_count, 0) AS kept_rows, coalesce(volume_tokens, 0) AS kept_tokens,
       (landed_rows - kept_rows) / landed_rows AS excess_share
FROM landed LEFT JOIN fct_daily_summary USING (day)
