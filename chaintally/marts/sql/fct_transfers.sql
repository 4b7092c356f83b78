-- uses: int_transfers_enriched
SELECT * FROM int_transfers_enriched WHERE amount_raw <> 0
