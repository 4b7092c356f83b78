-- uses: landed_from_every_feed as raw_transfers, bootstrap_rollups
SELECT * FROM bootstrap_rollups
