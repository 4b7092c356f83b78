-- uses: stg_transfers, int_transfers_enriched, fct_transfers, fct_hourly_activity, fct_daily_summary
SELECT model, row_count, coalesce(transfers, 0)::BIGINT AS transfer_count,
       coalesce(volume, 0) AS volume_tokens
FROM (
    SELECT 'stg_transfers', count(*), count(*), sum(amount_raw * 0.000001) FROM stg_transfers
    UNION ALL
    SELECT 'int_transfers_enriched', count(*), count(*), sum(amount_tokens)
    FROM int_transfers_enriched
    UNION ALL
    SELECT 'fct_transfers', count(*), count(*), sum(amount_tokens) FROM fct_transfers
    UNION ALL
    SELECT 'fct_hourly_activity', count(*), sum(transfer_count), sum(volume_tokens)
    FROM fct_hourly_activity
    UNION ALL
    SELECT 'fct_daily_summary', count(*), sum(transfer_count), sum(volume_tokens)
    FROM fct_daily_summary
) totals(model, row_count, transfers, volume)
