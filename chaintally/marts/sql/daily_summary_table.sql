-- uses: fct_daily_summary
WITH divided AS (
    SELECT *, replace(volume_tokens::VARCHAR, '.', '')::HUGEINT AS units,
           transfer_count * 10000 AS divisor, units // divisor AS cents, units % divisor AS rest
    FROM fct_daily_summary
)
SELECT day, volume_tokens, transfer_count, unique_senders,
       (cents + (2 * rest > divisor OR (2 * rest = divisor AND cents % 2 = 1))::INT) / 100 AS avg_size
FROM divided
