-- uses: stg_transfers, dated_blocks
SELECT event_id, block_number, below.block AS block_below, above.block AS block_above,
       to_timestamp(below.t + floor(
           (block_number - below.block) / greatest(above.block - below.block, 1) * (above.t - below.t)
       )) AS estimated_at
FROM stg_transfers
ASOF LEFT JOIN dated_blocks below ON block_number >= below.block
ASOF LEFT JOIN dated_blocks above ON block_number <= above.block
WHERE epoch(block_timestamp) <= 0
