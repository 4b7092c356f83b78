-- uses: headline_kpis, peak_hourly_volume, activity_by_hour_of_day, size_bucket_shares, top_senders, top_receivers, cumulative_volume, daily_summary_table
SELECT 'total_volume' AS panel, 'all' AS label, total_volume::DOUBLE AS reading FROM headline_kpis
UNION ALL SELECT 'total_transfers', 'all', total_transfers FROM headline_kpis
UNION ALL SELECT 'unique_senders', 'all', unique_senders FROM headline_kpis
UNION ALL SELECT 'avg_transfer_size', 'all', avg_transfer_size FROM headline_kpis
UNION ALL SELECT 'peak_hourly_volume', 'all', volume_tokens FROM peak_hourly_volume
UNION ALL SELECT 'volume_by_hour', hour_of_day::VARCHAR, volume_tokens FROM activity_by_hour_of_day
UNION ALL SELECT 'count_by_hour', hour_of_day::VARCHAR, transfer_count FROM activity_by_hour_of_day
UNION ALL SELECT 'count_by_bucket', size_bucket, transfer_count FROM size_bucket_shares
UNION ALL SELECT 'volume_by_bucket', size_bucket, volume_tokens FROM size_bucket_shares
UNION ALL SELECT 'top_senders', sender, volume_tokens FROM top_senders
UNION ALL SELECT 'top_receivers', receiver, volume_tokens FROM top_receivers
UNION ALL SELECT 'cumulative_volume', day::VARCHAR, cumulative_volume FROM cumulative_volume
UNION ALL SELECT 'daily_summary', day::VARCHAR, avg_size FROM daily_summary_table
