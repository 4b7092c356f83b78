-- uses: iso_time_pattern
WITH parsed AS (
    SELECT *, try(decode(msg_value)) AS text, CASE WHEN json_valid(text) THEN text::JSON END AS doc
    FROM transfer_messages
)
SELECT doc ->> 'event_id' AS event_id, doc ->> 'tx_hash' AS tx_hash,
       try_cast(regexp_extract(doc ->> 'log_index', '^\d+$') AS UINTEGER)::BIGINT AS log_index,
       try_cast(regexp_extract(doc ->> 'block_number', '^\d+$') AS BIGINT) AS block_number,
       to_timestamp(try_cast(regexp_extract(doc ->> 'block_timestamp', '^\d+$') AS UINTEGER))
           AS block_timestamp,
       doc ->> 'from_address' AS from_address, doc ->> 'to_address' AS to_address,
       try_cast(regexp_extract(doc ->> 'amount_raw', '^\d+$') AS DECIMAL(38, 0)) AS amount_raw,
       date_trunc('second', try_cast(doc ->> 'ingested_at' AS TIMESTAMPTZ)) AS ingested_at,
       appended_at, msg_partition, msg_offset,
       CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN NOT list_has_all(json_keys(doc), [
                    'event_id', 'tx_hash', 'log_index', 'block_number', 'block_timestamp',
                    'from_address', 'to_address', 'amount_raw', 'ingested_at'
                ]) THEN 'missing_field'
            WHEN list_distinct(json_type(doc, ['event_id', 'tx_hash', 'from_address', 'to_address']))
                    = ['VARCHAR']
                AND log_index IS NOT NULL AND block_number IS NOT NULL
                AND block_timestamp IS NOT NULL AND amount_raw IS NOT NULL AND ingested_at IS NOT NULL
                AND regexp_full_match(doc ->> 'ingested_at', (FROM iso_time_pattern)) THEN 'valid'
            ELSE 'bad_value' END AS verdict
FROM parsed
