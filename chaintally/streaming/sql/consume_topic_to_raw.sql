-- uses: valid_messages
SELECT * EXCLUDE (appended_at, arrival)
FROM valid_messages
QUALIFY arrival = max(arrival) OVER (PARTITION BY event_id)
