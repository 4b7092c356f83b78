-- uses: fct_transfers
SELECT from_address AS sender, count(*) AS transfer_count, sum(amount_tokens) AS volume_tokens,
       volume_tokens::DOUBLE / transfer_count AS avg_size
FROM fct_transfers
GROUP BY 1
ORDER BY volume_tokens DESC, sender
LIMIT 10
