-- uses: landed_after_hourly_runs as raw_transfers, fct_hourly_activity
SELECT *
FROM fct_hourly_activity
WHERE (SELECT max(block_timestamp) FROM raw_transfers)
      >= (SELECT max(polled_at) - INTERVAL 2 HOUR FROM chain_heads)
