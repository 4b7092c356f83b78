-- uses: int_transfers_enriched
SELECT date_trunc('hour', block_timestamp) AS hour, count(*) AS transfer_count,
       sum(amount_tokens) AS volume_tokens, count(DISTINCT from_address) AS unique_senders
FROM int_transfers_enriched
GROUP BY 1
