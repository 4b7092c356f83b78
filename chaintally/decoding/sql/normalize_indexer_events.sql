-- uses: judged_pages, iso_time_pattern
WITH events AS (
    SELECT scan_id, page_number, generate_subscripts(items, 1)::INT AS item_number,
           unnest(items) AS item
    FROM judged_pages
),
numbered AS (
    SELECT *,
           try_cast(regexp_extract(item ->> 'log_offset', '^\d+$') AS BIGINT) AS log_offset,
           try_cast(regexp_extract(item ->> 'block_height', '^\d+$') AS BIGINT) AS height,
           CASE WHEN regexp_full_match(item ->> 'block_signed_at', (FROM iso_time_pattern))
               THEN floor(epoch(try_cast(item ->> 'block_signed_at' AS TIMESTAMPTZ)))::BIGINT
           END AS seconds
    FROM events
)
SELECT scan_id, page_number, item_number, item ->> 'tx_hash' AS tx_hash,
       printf('0x%x', log_offset) AS log_index, printf('0x%x', height) AS block_number,
       CASE WHEN seconds >= 0 THEN printf('0x%x', seconds) END AS block_timestamp,
       (item -> 'raw_log_topics')::VARCHAR[] AS topics, item ->> 'raw_log_data' AS log_data
FROM numbered
