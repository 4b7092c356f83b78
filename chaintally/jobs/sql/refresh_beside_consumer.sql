-- uses: answered_polls, landed_beside_consumer as raw_transfers, fct_daily_summary
SELECT day, landed_rows, landed_rows - coalesce(earlier_rows, 0) AS consumed_rows,
       coalesce(transfer_count, 0) AS transfer_count, coalesce(volume_tokens, 0) AS volume_tokens
FROM (SELECT block_timestamp::DATE AS day, count(*) AS landed_rows FROM raw_transfers GROUP BY 1)
LEFT JOIN (SELECT block_timestamp::DATE AS day, count(*) AS earlier_rows
           FROM main.raw_transfers GROUP BY 1) USING (day)
LEFT JOIN fct_daily_summary USING (day)
WHERE (SELECT max(block_timestamp) FROM raw_transfers)
      >= (SELECT max(polled_at) - INTERVAL 2 HOUR FROM answered_polls)
