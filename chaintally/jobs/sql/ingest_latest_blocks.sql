-- uses: landed_after_latest_blocks as raw_transfers, fct_daily_summary
SELECT * FROM fct_daily_summary
