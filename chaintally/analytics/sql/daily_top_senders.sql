-- uses: fct_transfers
WITH ranked AS (
    SELECT block_timestamp::DATE AS day, from_address AS sender, sum(amount_tokens) AS volume_tokens,
           row_number() OVER (PARTITION BY day ORDER BY volume_tokens DESC, sender) AS place
    FROM fct_transfers
    GROUP BY 1, 2
)
SELECT this.day, this.place, this.sender, this.volume_tokens, earlier.place AS previous_place
FROM ranked this
LEFT JOIN ranked earlier ON earlier.sender = this.sender AND earlier.day = this.day - 1
WHERE this.place <= 10
