-- uses: fct_hourly_activity
SELECT first(hour ORDER BY volume_tokens DESC, hour) AS hour,
       coalesce(max(volume_tokens), 0) AS volume_tokens
FROM fct_hourly_activity
