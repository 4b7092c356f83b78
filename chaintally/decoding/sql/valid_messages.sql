-- uses: judged_messages
SELECT * EXCLUDE (verdict),
       row_number() OVER (ORDER BY appended_at, msg_partition, msg_offset) AS arrival
FROM judged_messages
WHERE verdict = 'valid'
