-- uses: decode_transfer_logs, answered_polls
SELECT from_address AS msg_key,
       * REPLACE (epoch(block_timestamp)::BIGINT AS block_timestamp,
                  strftime(ingested_at, '%Y-%m-%dT%H:%M:%S') AS ingested_at)
FROM decode_transfer_logs
WHERE block_number <= (SELECT max(head) FROM answered_polls)
