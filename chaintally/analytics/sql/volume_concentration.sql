-- uses: fct_transfers
WITH volumes AS (
    SELECT block_timestamp::DATE AS day, from_address, sum(amount_raw) AS x
    FROM fct_transfers
    GROUP BY 1, 2
),
ranked AS (
    SELECT day, x, count(*) OVER whole_day AS n, sum(x) OVER whole_day AS s,
           row_number() OVER ascending AS i, sum(x) OVER ascending - x AS below
    FROM volumes
    WINDOW whole_day AS (PARTITION BY day), ascending AS (PARTITION BY day ORDER BY x, from_address)
)
SELECT day, n AS sender_count,
       (sum(x) FILTER (i > n - (n + 99) // 100))::DOUBLE / s::DOUBLE AS top_share,
       sum((2 * i - n - 1) * x::DOUBLE) / (n * s::DOUBLE) AS gini,
       min(n - i + 1) FILTER (s - below >= below) AS half_volume_senders
FROM ranked
GROUP BY day, n, s
