-- uses: fct_transfers
WITH flows AS (
    SELECT from_address, to_address, count(*) AS n, sum(amount_tokens) AS tokens
    FROM fct_transfers
    GROUP BY 1, 2
)
SELECT forth.from_address AS address_a, forth.to_address AS address_b, forth.n AS a_to_b_count,
       back.n AS b_to_a_count, forth.tokens AS a_to_b_tokens, back.tokens AS b_to_a_tokens,
       forth.tokens - back.tokens AS net_tokens
FROM flows forth
JOIN flows back ON back.from_address = forth.to_address AND back.to_address = forth.from_address
WHERE forth.from_address < forth.to_address
