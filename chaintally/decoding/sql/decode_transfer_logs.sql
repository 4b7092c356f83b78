-- uses: contract_logs as fetched_logs, decoded_logs
SELECT * EXCLUDE (block_hash) FROM decoded_logs
