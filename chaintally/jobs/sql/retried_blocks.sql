-- uses: retry_plan_from_failure_log, judged_replies, repaired_reply_logs
WITH serving AS (
    FROM judged_replies
    ANTI JOIN (FROM repaired_reply_logs WHERE block_timestamp IS NULL) USING (request_id, attempt)
    WHERE outcome = 'ok' AND attempt BETWEEN 1 AND 3
)
FROM (SELECT p.start_block AS planned_start, request_id, attempt, fetched_at,
             unnest(generate_series(greatest(p.start_block, s.start_block),
                                    least(p.end_block, s.end_block))) AS height
      FROM retry_plan_from_failure_log p
      JOIN serving s ON s.start_block <= p.end_block AND s.end_block >= p.start_block)
QUALIFY row_number() OVER (PARTITION BY height ORDER BY attempt, request_id) = 1
