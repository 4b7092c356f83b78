-- uses: contract_logs as fetched_logs, decoded_logs, numbered_headers, answered_polls
WITH sightings AS (
    SELECT event_id, block_number, lower(block_hash) AS block_hash, max(amount_raw) AS amount_raw
    FROM decoded_logs
    GROUP BY 1, 2, 3
),
canonical AS (
    SELECT height, first(header_hash ORDER BY header_fetched_at DESC, header_hash DESC) AS hash
    FROM numbered_headers
    WHERE header_hash IS NOT NULL
    GROUP BY 1
)
SELECT sightings.*,
       CASE WHEN block_hash IS NULL OR hash IS NULL THEN 'unverified'
            WHEN block_hash <> hash THEN 'orphaned'
            WHEN block_number <= (SELECT max(head) - 7200 FROM answered_polls) THEN 'final'
            ELSE 'pending' END AS finality
FROM sightings LEFT JOIN canonical ON height = block_number
