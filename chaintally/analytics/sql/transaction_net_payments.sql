-- uses: fct_transfers, ledger_entries
WITH nets AS (
    SELECT tx_hash, address, sum(CASE WHEN sent THEN -amount_tokens ELSE amount_tokens END) AS net
    FROM ledger_entries
    GROUP BY 1, 2
),
gross AS (
    SELECT tx_hash, count(*) AS legs, sum(amount_tokens) AS gross_tokens FROM fct_transfers GROUP BY 1
)
SELECT tx_hash, legs, gross_tokens, coalesce(sum(net) FILTER (net > 0), 0) AS net_tokens,
       count(*) FILTER (net > 0) AS payee_count,
       first(address ORDER BY net, address) FILTER (net < 0) AS payer,
       first(address ORDER BY net DESC, address) FILTER (net > 0) AS payee
FROM gross JOIN nets USING (tx_hash)
GROUP BY 1, 2, 3
