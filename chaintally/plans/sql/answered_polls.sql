SELECT polled_at,
       try_cast('0x' || regexp_extract(head_block, '^(?:0[xX])?0*([0-9a-fA-F]+)$', 1) AS BIGINT) AS head
FROM chain_heads
WHERE head IS NOT NULL
