-- uses: all_feeds
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY event_id ORDER BY ingested_at DESC, tx_hash DESC, log_index DESC, block_number DESC,
            block_timestamp DESC, from_address DESC, to_address DESC, amount_raw DESC, feed) AS place
    FROM all_feeds
),
versions AS (FROM ranked QUALIFY place = min(place) OVER (PARTITION BY event_id, feed)),
disputes AS (
    SELECT event_id, count(*)::INT AS feed_count, concat_ws(',',
        if(count(DISTINCT tx_hash) > 1, 'tx_hash', NULL),
        if(count(DISTINCT log_index) > 1, 'log_index', NULL),
        if(count(DISTINCT block_number) > 1, 'block_number', NULL),
        if(count(DISTINCT block_timestamp) > 1, 'block_timestamp', NULL),
        if(count(DISTINCT lower(from_address)) > 1, 'from_address', NULL),
        if(count(DISTINCT lower(to_address)) > 1, 'to_address', NULL),
        if(count(DISTINCT amount_raw) > 1, 'amount_raw', NULL)) AS disputed_fields
    FROM versions GROUP BY 1
)
SELECT event_id, tx_hash, log_index, block_number, block_timestamp, from_address, to_address,
       amount_raw, ingested_at, feed AS winning_feed, feed_count, disputed_fields
FROM versions JOIN disputes USING (event_id)
WHERE place = 1
