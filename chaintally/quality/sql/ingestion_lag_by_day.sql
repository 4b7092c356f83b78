WITH first_landings AS (
    SELECT block_timestamp::DATE AS day, (epoch(ingested_at) - epoch(block_timestamp))::BIGINT AS lag
    FROM raw_transfers
    WHERE epoch(block_timestamp) > 0
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, block_timestamp) = 1
),
days AS (SELECT day, count(*) AS n, list(lag ORDER BY lag) AS lags FROM first_landings GROUP BY 1)
SELECT day, n AS transfer_count, lags[(n * 50 + 99) // 100] AS p50_seconds,
       lags[(n * 95 + 99) // 100] AS p95_seconds, lags[(n * 99 + 99) // 100] AS p99_seconds,
       lags[n] AS max_seconds, len([lag FOR lag IN lags IF lag > 5400]) AS late_count
FROM days
