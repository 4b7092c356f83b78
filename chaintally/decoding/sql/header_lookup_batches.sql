-- uses: numbered_logs, block_times
SELECT height AS block_number, (row_number() OVER (ORDER BY height) - 1) // 100 AS batch_number,
       count(*) AS logs_waiting, height IN (SELECT height FROM block_times) AS resolved
FROM numbered_logs
WHERE waiting AND height IS NOT NULL
GROUP BY height
