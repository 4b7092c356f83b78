-- uses: fct_transfers
WITH RECURSIVE trails(address, block, log) AS (
    SELECT to_address, block_number, log_index
    FROM fct_transfers
    WHERE from_address = '0x' || repeat('0', 40)
    UNION
    SELECT to_address, block_number, log_index
    FROM trails JOIN fct_transfers ON from_address = address AND (block_number, log_index) > (block, log)
)
SELECT address, block AS reached_block, log AS reached_log_index
FROM trails
WHERE address <> '0x' || repeat('0', 40)
QUALIFY row_number() OVER (PARTITION BY address ORDER BY block, log) = 1
