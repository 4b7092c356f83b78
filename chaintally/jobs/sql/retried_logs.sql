-- uses: retried_blocks, repaired_reply_logs
SELECT tx_hash, log_index, block_number, topics, log_data, fetched_at, NULL AS block_hash,
       block_timestamp
FROM repaired_reply_logs JOIN retried_blocks USING (request_id, attempt, height)
