-- uses: int_transfers_enriched
SELECT *, from_address AS address, to_address AS other, true AS sent FROM int_transfers_enriched
UNION ALL
SELECT *, to_address, from_address, false FROM int_transfers_enriched
