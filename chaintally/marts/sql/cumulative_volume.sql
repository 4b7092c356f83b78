-- uses: fct_daily_summary
SELECT day, sum(volume_tokens) OVER (ORDER BY day) AS cumulative_volume FROM fct_daily_summary
