-- uses: fct_transfers
SELECT from_address AS source, to_address AS target, count(*) AS transfers,
       sum(amount_tokens) AS tokens
FROM fct_transfers
WHERE source <> target AND '0x' || repeat('0', 40) NOT IN (source, target)
GROUP BY 1, 2
