-- uses: dated_blocks
SELECT to_timestamp(t)::DATE AS day, min(block) AS first_block, max(block) AS last_block,
       (last_block - first_block) / nullif(arg_max(t, block) - arg_min(t, block), 0)
           AS blocks_per_second,
       120 / nullif(blocks_per_second, 0) AS lookback_minutes
FROM dated_blocks
GROUP BY 1
