-- uses: fct_transfers
WITH payments AS (
    SELECT *, row_number() OVER (ORDER BY block_number, log_index, event_id) AS place
    FROM fct_transfers
    WHERE from_address <> to_address AND epoch(block_timestamp) > 0
)
SELECT sent.event_id AS out_event_id, got.event_id AS in_event_id, sent.from_address AS address,
       (epoch(sent.block_timestamp) - epoch(got.block_timestamp))::BIGINT AS held_seconds,
       got.amount_raw - sent.amount_raw AS kept_raw
FROM payments sent
ASOF JOIN payments got ON got.to_address = sent.from_address AND sent.place > got.place
WHERE held_seconds BETWEEN 0 AND 3600
  AND kept_raw::HUGEINT BETWEEN 0 AND got.amount_raw::HUGEINT // 20
