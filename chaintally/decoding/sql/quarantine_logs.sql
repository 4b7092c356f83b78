-- uses: contract_logs as fetched_logs, judged_logs
SELECT tx_hash, log_index, block_number, block_timestamp, topics, log_data, fetched_at, reason
FROM judged_logs
WHERE reason IS NOT NULL
