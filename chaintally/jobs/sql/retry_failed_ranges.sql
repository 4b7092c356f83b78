-- uses: retry_plan_from_failure_log, retried_blocks, retried_logs as fetched_logs, decoded_logs
SELECT start_block, end_block, closed_blocks, end_block - start_block + 1 - closed_blocks AS open_blocks,
       count(event_id) AS rows_landed, coalesce(sum(amount_raw), 0) AS volume_raw,
       count(DISTINCT event_id) FILTER (event_id NOT IN (SELECT event_id FROM raw_transfers))
           AS new_events
FROM (SELECT *, (SELECT count(*) FROM retried_blocks WHERE planned_start = start_block) AS closed_blocks
      FROM retry_plan_from_failure_log)
LEFT JOIN decoded_logs ON block_number BETWEEN start_block AND end_block
GROUP BY 1, 2, 3
