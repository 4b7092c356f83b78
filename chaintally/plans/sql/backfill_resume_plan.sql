-- uses: answered_polls, judged_replies
WITH missing(block) AS (
    SELECT unnest(generate_series(greatest(max(head) - 2419200, 0), max(head) - 1))
    FROM answered_polls
    EXCEPT
    SELECT unnest(generate_series(start_block, end_block)) FROM judged_replies WHERE outcome = 'ok'
)
SELECT min(block) AS start_block, max(block) AS end_block, count(*) AS blocks,
       (count(*) + 4) // 5 AS requests
FROM (SELECT block, block - row_number() OVER (ORDER BY block) AS run FROM missing)
GROUP BY run
