-- uses: answered_polls
WITH spans AS (
    SELECT *, (SELECT max(head) FROM answered_polls) AS head
    FROM (VALUES ('latest', 5, 1, 2000), ('hourly', 7200, 0, 2000), ('node_backfill', 2419200, 1, 5),
                 ('indexer_backfill', 1209600, 0, 900000)) presets(preset, lookback, held_back, size)
)
SELECT preset, start_block, least(start_block + size - 1, head - held_back) AS end_block
FROM (
    SELECT *, unnest(generate_series(greatest(head - lookback, 0), head - held_back, size))
               AS start_block
    FROM spans
)
