-- uses: all_feeds
WITH holders AS (SELECT event_id, count(DISTINCT feed) AS feeds FROM all_feeds GROUP BY 1)
SELECT feed, strftime(block_timestamp, '%Y%m')::INT AS event_month, count(*) AS row_count,
       count(DISTINCT event_id) AS distinct_events, sum(amount_raw) AS volume_raw,
       count(DISTINCT event_id) FILTER (feeds = 1) AS only_here
FROM all_feeds JOIN holders USING (event_id)
GROUP BY 1, 2
