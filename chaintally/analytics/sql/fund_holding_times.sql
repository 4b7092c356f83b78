-- uses: stg_transfers
WITH entries AS (
    SELECT unnest([from_address, to_address]) AS address, unnest([true, false]) AS sent, event_id,
           block_number, log_index, amount_raw::HUGEINT AS amount, epoch(block_timestamp) AS seconds
    FROM stg_transfers
    WHERE amount_raw <> 0 AND from_address <> to_address AND epoch(block_timestamp) > 0
),
running AS (
    SELECT *, sum(if(sent, amount, 0)) OVER so_far AS paid, sum(if(sent, 0, amount)) OVER so_far AS got,
           row_number() OVER so_far AS step
    FROM entries WINDOW so_far AS (PARTITION BY address ORDER BY block_number, log_index, event_id)
),
spending AS (
    SELECT *, lag(spent, 1, 0) OVER (PARTITION BY address ORDER BY step) AS spent_before
    FROM (SELECT *, paid - greatest(max(paid - got) OVER (PARTITION BY address ORDER BY step), 0) AS spent
          FROM running)
),
funding AS (
    SELECT p.event_id, p.address AS sender, p.amount, p.seconds - r.seconds AS held,
           CASE WHEN r.got IS NOT NULL
                THEN least(p.spent, r.got) - greatest(p.spent_before, r.got - r.amount) END AS units
    FROM spending p
    LEFT JOIN (FROM running WHERE NOT sent) r
        ON r.address = p.address AND r.got > p.spent_before AND r.got - r.amount < p.spent
    WHERE p.sent AND p.address <> '0x' || repeat('0', 40)
)
SELECT event_id, sender, coalesce(sum(units), 0)::DECIMAL(38, 0) AS funded_raw,
       (amount - coalesce(sum(units), 0))::DECIMAL(38, 0) AS unfunded_raw,
       count(units) FILTER (units > 0) AS receipts_used,
       sum(units::DOUBLE * held) / nullif(sum(units), 0) AS mean_held_seconds
FROM funding
GROUP BY event_id, sender, amount
