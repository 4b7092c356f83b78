SELECT (year(block_timestamp) * 100 + month(block_timestamp))::INT AS event_month,
       ingested_at::DATE AS load_day, count(*) AS row_count,
       count(DISTINCT event_id) AS distinct_events, sum(amount_raw) AS volume_raw,
       max(load_day) OVER () - load_day > 7 AS merged
FROM raw_transfers
GROUP BY 1, 2
