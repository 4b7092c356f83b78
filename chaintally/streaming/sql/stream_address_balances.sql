-- uses: ledger_entries
SELECT address, count(*) FILTER (sent) AS sent_count, count(*) FILTER (NOT sent) AS received_count,
       sum(CASE WHEN sent THEN -amount_tokens ELSE amount_tokens END) AS balance_tokens
FROM ledger_entries
WHERE amount_raw <> 0
GROUP BY 1
