-- uses: judged_messages
SELECT msg_partition, msg_offset, verdict, CASE WHEN verdict = 'valid' THEN event_id END AS event_id
FROM judged_messages
