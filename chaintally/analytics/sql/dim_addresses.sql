-- uses: ledger_entries, current_labels
SELECT address,
       count(*) FILTER (sent) AS sent_count,
       coalesce(sum(amount_tokens) FILTER (sent), 0) AS sent_tokens,
       count(*) FILTER (NOT sent) AS received_count,
       coalesce(sum(amount_tokens) FILTER (NOT sent), 0) AS received_tokens,
       count(DISTINCT other) FILTER (other <> address) AS counterparties,
       min(block_timestamp) FILTER (epoch(block_timestamp) > 0) AS first_seen,
       max(block_timestamp) FILTER (epoch(block_timestamp) > 0) AS last_seen,
       label
FROM ledger_entries LEFT JOIN current_labels USING (address)
GROUP BY address, label
