-- uses: int_transfers_enriched
WITH labels AS (
    SELECT lower(address) AS address, labeled_at AS valid_from, min(label) AS label
    FROM address_labels WHERE label IS NOT NULL GROUP BY 1, 2
),
periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY address ORDER BY valid_from) AS valid_to
    FROM (FROM labels
          QUALIFY label IS DISTINCT FROM lag(label) OVER (PARTITION BY address ORDER BY valid_from))
),
entries AS (
    SELECT unnest([from_address, to_address]) AS holder, unnest([true, false]) AS sent, *
    FROM int_transfers_enriched
)
SELECT address, label, valid_from, valid_to,
       count(holder) FILTER (sent) AS sent_count,
       coalesce(sum(amount_tokens) FILTER (sent), 0) AS sent_tokens,
       count(holder) FILTER (NOT sent) AS received_count,
       coalesce(sum(amount_tokens) FILTER (NOT sent), 0) AS received_tokens
FROM periods
LEFT JOIN entries ON holder = address AND block_timestamp >= valid_from
    AND block_timestamp < coalesce(valid_to, 'infinity')
GROUP BY ALL
