-- uses: deciding_attempts, node_load_logs as fetched_logs, judged_logs
SELECT count(*) AS requests, coalesce(sum(end_block - start_block + 1), 0)::BIGINT AS blocks_requested,
       count(failure) AS ranges_skipped, (SELECT count(*) FROM judged_logs) AS logs_fetched,
       (SELECT count(*) - count(reason) FROM judged_logs) AS rows_inserted,
       (SELECT count(reason) FROM judged_logs) AS logs_rejected
FROM deciding_attempts
