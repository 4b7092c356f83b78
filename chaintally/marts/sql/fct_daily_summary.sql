-- uses: int_transfers_enriched
SELECT block_timestamp::DATE AS day, count(*) AS transfer_count,
       sum(amount_tokens) AS volume_tokens, count(DISTINCT from_address) AS unique_senders,
       volume_tokens::DOUBLE / transfer_count AS avg_amount_tokens
FROM int_transfers_enriched
GROUP BY 1
