-- uses: fct_transfers
WITH times AS (
    SELECT DISTINCT from_address AS sender, to_address AS receiver, amount_raw,
           epoch(block_timestamp)::BIGINT AS t
    FROM fct_transfers
    WHERE epoch(block_timestamp) > 0
),
gaps AS (
    SELECT *, t - lag(t) OVER (PARTITION BY sender, receiver, amount_raw ORDER BY t) AS gap FROM times
)
SELECT sender, receiver, amount_raw, count(*) AS payments, to_timestamp(min(t)) AS first_at,
       to_timestamp(max(t)) AS last_at, avg(gap) AS mean_gap_seconds
FROM gaps
GROUP BY 1, 2, 3
HAVING count(*) >= 4 AND min(gap) >= 3600 AND max(gap) <= 1.1 * min(gap)
