-- uses: fct_hourly_activity
WITH hours AS (
    SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour
    FROM fct_hourly_activity
    WHERE epoch(hour) > 0
),
counted AS (
    SELECT hour, coalesce(transfer_count, 0) AS n, (hour(hour), isodow(hour) >= 6) AS peers,
           median(n) OVER (PARTITION BY peers) AS usual_count
    FROM hours LEFT JOIN fct_hourly_activity USING (hour)
)
SELECT hour, n AS transfer_count, usual_count,
       median(abs(n - usual_count)) OVER (PARTITION BY peers) AS spread,
       (n - usual_count) / greatest(spread, 1) AS score, abs(score) > 6 AS is_anomaly
FROM counted
