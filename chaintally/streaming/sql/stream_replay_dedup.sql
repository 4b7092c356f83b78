-- uses: valid_messages
SELECT * EXCLUDE (appended_at, msg_partition, msg_offset, arrival)
         REPLACE (lower(from_address) AS from_address, lower(to_address) AS to_address)
FROM valid_messages
QUALIFY arrival = min(arrival) OVER (PARTITION BY event_id)
