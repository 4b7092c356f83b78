-- uses: header_lookup_batches
SELECT block_number, logs_waiting FROM header_lookup_batches WHERE NOT resolved
