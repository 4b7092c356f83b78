SELECT try_cast('0x' || regexp_extract(block_number, '^(?:0[xX])?0*([0-9a-fA-F]+)$', 1) AS BIGINT)
           AS height,
       try_cast('0x' || regexp_extract(block_timestamp, '^(?:0[xX])?0*([0-9a-fA-F]{1,8})$', 1)
           AS BIGINT) AS header_seconds,
       lower(block_hash) AS header_hash, fetched_at AS header_fetched_at
FROM block_headers
