-- uses: deciding_attempts
SELECT request_id, start_block, end_block, fetched_at AS failed_at, failure AS reason
FROM deciding_attempts
WHERE failure IS NOT NULL
