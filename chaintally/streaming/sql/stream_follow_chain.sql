-- uses: answered_polls, decode_transfer_logs
WITH spans AS (
    SELECT polled_at, head AS end_block,
           coalesce((SELECT max(head) + 1 FROM answered_polls WHERE polled_at < poll.polled_at),
                    greatest(head - 7200, 0)) AS start_block
    FROM answered_polls poll
)
SELECT polled_at, start_block, end_block, count(event_id) AS log_count,
       coalesce(sum(amount_raw), 0) AS volume_raw
FROM spans LEFT JOIN decode_transfer_logs ON block_number BETWEEN start_block AND end_block
WHERE start_block <= end_block
GROUP BY 1, 2, 3
