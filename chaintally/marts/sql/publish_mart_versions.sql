WITH readings(reading, version) AS (VALUES ('after_failure', 1), ('previous', 1), ('after_publish', 2)),
covered AS (
    SELECT *, row_number() OVER (
        PARTITION BY reading, event_id ORDER BY ingested_at DESC, tx_hash DESC, log_index DESC, block_number DESC,
            block_timestamp DESC, from_address DESC, to_address DESC, amount_raw DESC) = 1 AS wins
    FROM readings JOIN raw_transfers
        ON version = 2 OR ingested_at < (SELECT max(ingested_at) - INTERVAL 7 DAY FROM raw_transfers)
),
placed AS (
    SELECT *, CASE WHEN NOT wins THEN NULL
                   WHEN mart = 'fct_hourly_activity' THEN date_trunc('hour', block_timestamp)::VARCHAR
                   WHEN mart = 'fct_daily_summary' THEN block_timestamp::DATE::VARCHAR
                   WHEN amount_raw <> 0 THEN event_id END AS mart_row
    FROM (SELECT *, unnest(['fct_transfers', 'fct_hourly_activity', 'fct_daily_summary']) AS mart
          FROM readings)
    LEFT JOIN covered USING (reading, version)
)
SELECT reading, mart, version, count(event_id) AS covered_rows, count(DISTINCT mart_row) AS row_count,
       count(mart_row) AS transfer_count,
       coalesce(sum(amount_raw) FILTER (wins), 0) * 0.000001 AS volume_tokens
FROM placed
GROUP BY ALL
