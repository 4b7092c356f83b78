-- uses: numbered_logs, block_times
SELECT tx_hash, log_index, height AS block_number,
       to_timestamp(CASE WHEN waiting THEN header_seconds ELSE seconds END) AS block_timestamp,
       CASE WHEN NOT waiting THEN 'log'
            WHEN header_seconds IS NULL THEN 'unresolved'
            ELSE 'header' END AS time_source
FROM numbered_logs LEFT JOIN block_times USING (height)
