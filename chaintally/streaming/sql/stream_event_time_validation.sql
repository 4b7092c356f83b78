-- uses: valid_messages
SELECT appended_at::DATE AS arrival_day,
       CASE WHEN epoch(block_timestamp) = 0 THEN 'undated'
            WHEN delay < 0 THEN 'future'
            WHEN delay > 7200 THEN 'late'
            ELSE 'on_time' END AS timeliness,
       count(*) AS message_count, sum(amount_raw) AS volume_raw, max(delay) AS max_delay_seconds
FROM (
    SELECT *, (floor(epoch(appended_at)) - epoch(block_timestamp))::BIGINT AS delay FROM valid_messages
)
GROUP BY 1, 2
