-- uses: judged_replies
WITH numbered AS (
    SELECT *, unnest(generate_series(least(len(items), 1), len(items)))::INT AS item_number
    FROM judged_replies
)
SELECT request_id, attempt, item_number, outcome,
       items[item_number] ->> 'transactionHash' AS tx_hash,
       items[item_number] ->> 'logIndex' AS log_index,
       items[item_number] ->> 'blockNumber' AS block_number,
       items[item_number] ->> 'blockTimestamp' AS block_timestamp,
       (items[item_number] -> 'topics')::VARCHAR[] AS topics,
       items[item_number] ->> 'data' AS log_data
FROM numbered
