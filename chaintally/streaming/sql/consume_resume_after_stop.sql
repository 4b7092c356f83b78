-- uses: judged_messages
SELECT msg_partition, count(*) FILTER (verdict = 'valid') AS landed_rows,
       count(*) FILTER (verdict <> 'valid') AS quarantined_rows,
       count(DISTINCT event_id) FILTER (verdict = 'valid') AS distinct_events,
       coalesce(sum(amount_raw) FILTER (verdict = 'valid'), 0) AS volume_raw,
       max(msg_offset) + 1 AS next_offset
FROM judged_messages
GROUP BY 1
