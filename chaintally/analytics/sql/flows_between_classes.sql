-- uses: fct_transfers, current_labels
SELECT block_timestamp::DATE AS day, coalesce(sender.label, 'unlabeled') AS from_class,
       coalesce(receiver.label, 'unlabeled') AS to_class, count(*) AS transfer_count,
       sum(amount_tokens) AS volume_tokens
FROM fct_transfers
LEFT JOIN current_labels sender ON sender.address = from_address
LEFT JOIN current_labels receiver ON receiver.address = to_address
GROUP BY 1, 2, 3
