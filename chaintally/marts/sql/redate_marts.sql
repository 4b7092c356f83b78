-- uses: fct_transfers, block_times
WITH known AS (
    FROM (SELECT height, header_seconds AS seconds, 'header' AS source FROM block_times
          UNION ALL SELECT block_number, epoch(block_timestamp)::BIGINT, 'landed' FROM raw_transfers)
    WHERE seconds > 0
    QUALIFY row_number() OVER (PARTITION BY height ORDER BY source, seconds DESC) = 1
),
bracketed AS (
    SELECT f.*, a.seconds, greatest(b.height - a.height, 1) AS distance,
           (b.seconds - a.seconds)::HUGEINT * (block_number - a.height) AS rise,
           CASE WHEN epoch(block_timestamp) > 0 THEN 'own' WHEN a.height = block_number THEN a.source
                WHEN rise IS NULL THEN 'undated' ELSE 'estimated' END AS time_source
    FROM fct_transfers f
    ASOF LEFT JOIN known a ON block_number >= a.height
    ASOF LEFT JOIN known b ON block_number <= b.height
)
SELECT event_id, block_number,
       CASE WHEN time_source IN ('own', 'undated') THEN block_timestamp
            ELSE to_timestamp(seconds + rise // distance - (rise % distance < 0)::INT)
       END AS block_timestamp,
       amount_tokens, time_source
FROM bracketed
