-- uses: answered_polls
WITH runs AS (
    SELECT polled_at, greatest(head - 7200, 0) AS start_block, head AS end_block,
           (SELECT max(head) FROM answered_polls WHERE polled_at < poll.polled_at) AS reached
    FROM answered_polls poll
)
SELECT polled_at, start_block, end_block, greatest(start_block - reached - 1, 0) AS gap_blocks,
       CASE WHEN reached IS NULL THEN 0
            ELSE greatest(least(end_block, reached) - start_block + 1, 0) END AS overlap_blocks,
       (SELECT count(DISTINCT event_id) FROM raw_transfers
        WHERE block_number > reached AND block_number < start_block) AS gap_transfers
FROM runs
