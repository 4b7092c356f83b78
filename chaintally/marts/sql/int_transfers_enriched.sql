-- uses: stg_transfers
SELECT *, amount_raw * 0.000001 AS amount_tokens,
       CASE WHEN amount_tokens >= 100000 THEN 'mega'
            WHEN amount_tokens >= 10000 THEN 'whale'
            WHEN amount_tokens >= 1000 THEN 'large'
            WHEN amount_tokens >= 100 THEN 'medium'
            WHEN amount_tokens >= 10 THEN 'small'
            ELSE 'micro' END AS size_bucket
FROM stg_transfers
