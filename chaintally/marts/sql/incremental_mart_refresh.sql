-- uses: fct_daily_summary
WITH earlier AS (
    SELECT *
    FROM raw_transfers
    WHERE ingested_at < (SELECT max(ingested_at) - INTERVAL 168 HOUR FROM raw_transfers)
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY ingested_at DESC, tx_hash DESC, log_index DESC, block_number DESC,
                 block_timestamp DESC, from_address DESC, to_address DESC, amount_raw DESC
    ) = 1
),
earlier_days AS (
    SELECT block_timestamp::DATE AS day, count(*) AS n, sum(amount_raw * 0.000001) AS volume
    FROM earlier
    GROUP BY 1
)
SELECT day, coalesce(n, 0) AS count_before, coalesce(volume, 0) AS volume_before,
       coalesce(transfer_count, 0) AS count_after, coalesce(volume_tokens, 0) AS volume_after,
       CASE WHEN n IS NULL THEN 'inserted'
            WHEN transfer_count IS NULL THEN 'deleted'
            WHEN n <> transfer_count OR volume <> volume_tokens THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM earlier_days FULL JOIN fct_daily_summary USING (day)
