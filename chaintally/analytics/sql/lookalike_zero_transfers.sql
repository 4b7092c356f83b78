-- uses: stg_transfers
SELECT bait.event_id, bait.from_address AS victim, bait.to_address AS lookalike,
       paid.to_address AS imitated, bait.block_number - paid.block_number AS blocks_later
FROM stg_transfers bait
JOIN stg_transfers paid
  ON paid.from_address = bait.from_address AND paid.block_number < bait.block_number
 AND paid.to_address <> bait.to_address
 AND left(paid.to_address, 6) = left(bait.to_address, 6)
 AND right(paid.to_address, 4) = right(bait.to_address, 4)
WHERE bait.amount_raw = 0 AND paid.amount_raw <> 0
  AND length(bait.to_address) = 42 AND length(paid.to_address) = 42
QUALIFY row_number() OVER (PARTITION BY bait.event_id ORDER BY blocks_later, imitated) = 1
