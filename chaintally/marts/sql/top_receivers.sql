-- uses: fct_transfers
SELECT to_address AS receiver, count(*) AS transfer_count, sum(amount_tokens) AS volume_tokens
FROM fct_transfers
GROUP BY 1
ORDER BY volume_tokens DESC, receiver
LIMIT 10
