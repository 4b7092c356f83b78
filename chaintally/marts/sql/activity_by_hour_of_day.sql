-- uses: int_transfers_enriched
SELECT hour(block_timestamp)::INT AS hour_of_day, count(*) AS transfer_count,
       sum(amount_tokens) AS volume_tokens
FROM int_transfers_enriched
GROUP BY 1
