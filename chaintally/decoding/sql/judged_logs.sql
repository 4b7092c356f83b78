-- The logs in the table fetched_logs, with their numbers and the reason to reject them, if any.
WITH numbered AS (
    SELECT *,
           [log_index, block_number, coalesce(block_timestamp, '0'), log_data] AS texts,
           [regexp_extract(text, '^(?:0[xX])?0*([0-9a-fA-F]+)$', 1) FOR text IN texts] AS digits,
           [try_cast('0x' || d AS BIGINT) FOR d IN digits] AS numbers,
           lpad(digits[4], 32, '0') AS word,
           length(digits[4]) > 32 OR upper(word) >= hex(('1' || repeat('0', 38))::HUGEINT) AS too_large,
           CASE WHEN NOT too_large THEN
               try_cast('0x' || word[1:16] AS UBIGINT)::HUGEINT * 18446744073709551616
               + try_cast('0x' || word[17:32] AS UBIGINT)
           END::DECIMAL(38, 0) AS amount_raw
    FROM fetched_logs
)
SELECT *,
       CASE WHEN topics IS NULL THEN 'missing_field'
            WHEN len(topics) < 3 THEN 'too_few_topics'
            WHEN lower(topics[1]) IS DISTINCT FROM
                 '0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef'
                THEN 'not_transfer'
            WHEN list_count([tx_hash, log_index, block_number, log_data, topics[2], topics[3]]) < 6
                THEN 'missing_field'
            WHEN list_contains(digits, '') THEN 'bad_hex'
            WHEN too_large THEN 'amount_overflow'
            WHEN (numbers[1] < 2 ** 32 AND numbers[2] >= 0 AND numbers[3] < 2 ** 32) IS NOT TRUE
                THEN 'out_of_range'
       END AS reason
FROM numbered
