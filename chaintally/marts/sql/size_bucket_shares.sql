-- uses: fct_transfers
SELECT size_bucket, count(*) AS transfer_count, sum(amount_tokens) AS volume_tokens,
       100 * count(*) / (SELECT count(*) FROM fct_transfers) AS count_pct,
       100 * volume_tokens::DOUBLE / (SELECT sum(amount_tokens) FROM fct_transfers) AS volume_pct
FROM fct_transfers
GROUP BY 1
