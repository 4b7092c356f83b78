-- uses: numbered_logs, numbered_headers
SELECT tx_hash, log_index, log.height AS block_number, fetched_at,
       to_timestamp(header_seconds) AS block_timestamp, header_fetched_at
FROM numbered_logs log
LEFT JOIN numbered_headers header
       ON header.height = log.height AND header_seconds IS NOT NULL
      AND abs(epoch_us(header_fetched_at) - epoch_us(fetched_at)) <= 7200000000
WHERE waiting AND log.height IS NOT NULL
