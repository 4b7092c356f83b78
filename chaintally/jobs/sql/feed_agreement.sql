-- uses: all_feeds
WITH latest AS (
    SELECT *
    FROM all_feeds
    QUALIFY row_number() OVER (
        PARTITION BY event_id, feed
        ORDER BY ingested_at DESC, tx_hash DESC, log_index DESC, block_number DESC,
                 block_timestamp DESC, from_address DESC, to_address DESC, amount_raw DESC
    ) = 1
),
claims AS (
    SELECT event_id, feed,
           unnest(['block_number', 'block_timestamp', 'from_address', 'to_address', 'amount_raw'])
               AS field,
           unnest([block_number::VARCHAR, strftime(block_timestamp, '%Y-%m-%dT%H:%M:%S'),
                   lower(from_address), lower(to_address), amount_raw::VARCHAR]) AS value
    FROM latest
)
SELECT own.feed, field, count(DISTINCT event_id) AS shared_events,
       count(DISTINCT event_id) FILTER (own.value <> other.value) AS disputed_events,
       min(event_id) FILTER (own.value <> other.value) AS example_event_id
FROM claims own JOIN claims other USING (event_id, field)
WHERE own.feed <> other.feed
GROUP BY 1, 2
